"""Upper tail of the chi-square distribution.

One scalar per independence test, so it runs as a vectorised pandas UDF over
the single result row. Degrees of freedom are whole numbers, so the tail is a
finite sum.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from farebox.functions.workers import ship_package

ship_package()

def chi2_survival(statistic: float, dof: float) -> float:
    """P(X >= statistic) for X chi-square with ``dof`` degrees of freedom; 1 for dof 0."""
    if statistic is None or dof is None or math.isnan(statistic):
        return float("nan")
    if dof <= 0 or statistic <= 0:
        return 1.0
    x = statistic / 2.0
    # Each two degrees of freedom add one term; an odd number starts from the normal tail.
    odd = dof % 2
    total = math.erfc(math.sqrt(x)) if odd else 0.0
    powers = (k + odd / 2 for k in range(int(dof) // 2))
    return min(1.0, total + math.fsum(math.exp(p * math.log(x) - x - math.lgamma(p + 1)) for p in powers))


@pandas_udf(DoubleType())
def _chi2_tail(statistic: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series([chi2_survival(s, d) for s, d in zip(statistic, dof)], dtype="float64")


def chi2_tail(statistic: Column | str, dof: Column | str) -> Column:
    """Column form of :func:`chi2_survival`."""
    s = F.col(statistic) if isinstance(statistic, str) else statistic
    d = F.col(dof) if isinstance(dof, str) else dof
    return _chi2_tail(s.cast("double"), d.cast("double"))
