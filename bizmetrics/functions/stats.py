"""Statistical column expressions.

Tail probabilities call the special functions of Apache Commons Math,
which ships with Spark, through ``java_method``.  They run on aggregated
rows only, and every call is guarded because a NULL argument raises.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_ERF = "org.apache.commons.math3.special.Erf"
_BETA = "org.apache.commons.math3.special.Beta"


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as double; NULL when den is 0 or NULL."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.try_divide(n.cast("double"), F.nullif(d.cast("double"), F.lit(0.0)))


def normal_two_sided_p(z: Column) -> Column:
    """P(|Z| >= |z|) for a standard normal Z; NULL when z is NULL."""
    arg = F.abs(z) / F.lit(math.sqrt(2.0))
    call = F.call_function("java_method", F.lit(_ERF), F.lit("erfc"), arg.cast("double"))
    return F.when(z.isNotNull() & ~F.isnan(z), call.cast("double"))


def student_t_two_sided_p(t: Column, df: Column) -> Column:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom.

    Uses I_x(df/2, 1/2) with x = df / (df + t^2), the regularised
    incomplete beta function.
    """
    x = (df / (df + t * t)).cast("double")
    call = F.call_function(
        "java_method", F.lit(_BETA), F.lit("regularizedBeta"), x,
        (df / 2.0).cast("double"), F.lit(0.5).cast("double"),
    )
    ok = t.isNotNull() & df.isNotNull() & (df > 0) & ~F.isnan(t) & ~F.isnan(df)
    return F.when(ok, call.cast("double"))


def wilson_lower(successes: Column, n: Column, z: float = 1.96) -> Column:
    """Wilson score lower bound of a binomial share; NULL when n is 0."""
    nd = n.cast("double")
    p = successes.cast("double") / nd
    z2 = z * z
    centre = p + F.lit(z2) / (2.0 * nd)
    spread = F.lit(z) * F.sqrt(p * (1.0 - p) / nd + F.lit(z2) / (4.0 * nd * nd))
    return F.when(n > 0, (centre - spread) / (1.0 + F.lit(z2) / nd))
