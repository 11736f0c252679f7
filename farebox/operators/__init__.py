"""DataFrame -> DataFrame operators over conformed trips.

Conformed trips use the column names of :data:`farebox.operators.cleaning.STANDARD`:
``vendor_id, pickup_ts, dropoff_ts, passenger_count, trip_distance, pu_zone,
do_zone, payment_type, fare_amount, tip_amount, total_amount`` plus any extra
columns, passed through.
"""
