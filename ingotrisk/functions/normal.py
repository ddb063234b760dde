"""The standard normal quantile function (inverse CDF) as a column expression."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rational approximations from Wichura, "Algorithm AS 241: The Percentage Points of the Normal
# Distribution" (1988), as (numerator, denominator) coefficient pairs, highest degree first.
_CENTRAL_COEFFS = (
    (2.5090809287301226727e3, 5.2264952788528545610e3),
    (3.3430575583588128105e4, 2.8729085735721942674e4),
    (6.7265770927008700853e4, 3.9307895800092710610e4),
    (4.5921953931549871457e4, 2.1213794301586595867e4),
    (1.3731693765509461125e4, 5.3941960214247511077e3),
    (1.9715909503065514427e3, 6.8718700749205790830e2),
    (1.3314166789178437745e2, 4.2313330701600911252e1),
    (3.3871328727963666080, 1.0),
)
_TAIL_COEFFS = (
    (7.7454501427834140764e-4, 1.0507500716444168432e-9),
    (2.2723844989269184583e-2, 5.4759380849953449460e-4),
    (2.4178072517745061177e-1, 1.5198666563616457197e-2),
    (1.2704582524523683826, 1.4810397642748007459e-1),
    (3.6478483247632046050, 6.8976733498510000455e-1),
    (5.7694972214606914055, 1.6763848301838038494),
    (4.6303378461565452959, 2.0531916266377588219),
    (1.4234371107496835773, 1.0),
)
_FAR_TAIL_COEFFS = (
    (2.0103343992922881327e-7, 2.0442631033899397856e-15),
    (2.7115555687434875782e-5, 1.4215117583164458887e-7),
    (1.2426609473880784386e-3, 1.8463183175100546818e-5),
    (2.6532189526576123093e-2, 7.8686913114561325910e-4),
    (2.9656057182850489123e-1, 1.4875361290850614853e-2),
    (1.7848265399172913358, 1.3692988092273580531e-1),
    (5.4637849111641143699, 5.9983220655588793769e-1),
    (6.6579046435011037772, 1.0),
)


def normal_quantiles(column: str) -> Column:
    """Return the normal quantile of each probability to double precision; null outside (0, 1)."""
    p = f"double(`{column}`)"
    q = f"({p} - 0.5D)"
    r = f"sqrt(-ln(least({p}, 1 - {p})))"
    return F.expr(
        f"CASE WHEN abs({q}) <= 0.425D "
        f"THEN {q} * {_rational_function_sql(_CENTRAL_COEFFS, f'0.180625D - {q} * {q}')} "
        f"WHEN {r} <= 5 THEN sign({q}) * {_rational_function_sql(_TAIL_COEFFS, f'{r} - 1.6D')} "
        f"WHEN {p} < 1 THEN sign({q}) * {_rational_function_sql(_FAR_TAIL_COEFFS, f'{r} - 5')} END"
    )


def _rational_function_sql(coefficients: Sequence[tuple[float, float]], x: str) -> str:
    def polynomial_sql(coeffs: Sequence[float]) -> str:
        return reduce(
            lambda acc, coeff: f"({acc} * ({x}) + {coeff})", map("{}D".format, coeffs)
        )

    return " / ".join(map(polynomial_sql, zip(*coefficients)))
