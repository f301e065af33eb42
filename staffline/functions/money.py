"""Exact salary arithmetic for strike pay cuts.

Each strike cuts pay by 10%, compounded: the pay after ``k`` strikes is
``salary * 0.9^k`` rounded to cents, halves away from zero.  Doing this in
doubles misrounds a few salaries, so the factor ``0.9^k`` is looked up as an
decimal of 27 places, and Spark's decimal ``round`` then rounds half up.  Up to
27 strikes that factor is exact.  From 16 strikes on no integer salary falls on
half a cent, and the places left out are far too small to move a sum across it.
"""

from __future__ import annotations

from decimal import Context, Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pay keeps this share of itself per strike.
KEEP_RATE = Decimal("0.9")
MONEY = "decimal(18,2)"
# Largest count whose exact divisor still fits Spark's 38-digit decimals, for undoing cuts.
EXACT_STRIKES = 24


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lookup(values: list[Decimal], dtype: str, k: Column) -> Column:
    """``values[k - 1]`` as an exact decimal of type ``dtype`` (k in 1..len)."""
    table = F.array(*[F.lit(v).cast(dtype) for v in values])
    return F.element_at(table, k.cast("int"))


def _exact_range(k: Column) -> Column:
    return (k >= 1) & (k <= EXACT_STRIKES)


def cut_salary(salary: Column | str, strikes: Column | str) -> Column:
    """``salary * 0.9^strikes`` to cents, half away from zero; NULL salary gives NULL."""
    s = _col(salary).cast("decimal(10,0)")
    k = _col(strikes)
    # 0.9^k for each k that leaves a cent of any 32-bit salary.
    places, factors = Context(prec=60), [Decimal(1)]
    while factors[-1] * 2**31 > Decimal("0.001"):
        factors.append(places.multiply(factors[-1], KEEP_RATE))
    table = F.split(F.lit(",".join(f"{f:.27f}" for f in factors[1:])), ",").cast("array<decimal(27,27)>")
    factor = F.get(table, k.cast("int") - 1)
    return F.when(k <= 0, s.cast(MONEY)).otherwise(
        F.when(s.isNotNull() & k.isNotNull(), F.coalesce(F.round(s * factor, 2), F.lit(0)).cast(MONEY)))


def recover_salary(cut: Column | str, strikes: Column | str) -> Column:
    """Undo ``strikes`` cuts: ``cut / 0.9^strikes`` to cents, half away from zero.

    Computed as the integer division ``cut * 10^(k+2) / 9^k``; the remainder
    decides the last cent, so the result is exact.
    """
    c = _col(cut)
    k = _col(strikes)
    ks = range(1, EXACT_STRIKES + 1)
    num = F.abs(c).cast("decimal(12,0)") * _lookup([Decimal(10) ** (n + 2) for n in ks], "decimal(27,0)", k)
    den = _lookup([Decimal(9**n) for n in ks], "decimal(24,0)", k)
    # Decimal division rounds at six places, so the floor can be one too high;
    # a negative remainder shows it and is corrected.
    q0 = F.floor(num / den)
    r0 = num - q0 * den
    quotient = F.when(r0 < 0, q0 - 1).otherwise(q0)
    remainder = F.when(r0 < 0, r0 + den).otherwise(r0)
    cents = quotient + F.when(remainder * 2 >= den, 1).otherwise(0)
    signed = F.when(c < 0, -cents).otherwise(cents)
    approx = F.round(c.cast("double") / F.pow(F.lit(0.9), k.cast("double")), 2)
    return (F.when(k <= 0, c.cast(MONEY))
            .when(_exact_range(k), (signed.cast("decimal(20,0)") / F.lit(100)).cast(MONEY))
            .otherwise(approx.cast(MONEY)))


def salary_ladder_columns(salary: Column | str, strikes: Column | str, steps: int = 9) -> list[Column]:
    """``sc_1..sc_steps``: pay after k strikes when the count reached k, else 0."""
    s = _col(salary)
    k = _col(strikes)
    cols = []
    for n in range(1, steps + 1):
        value = F.round(s.cast("decimal(12,2)") * F.lit(KEEP_RATE**n), 2).cast(MONEY)
        cols.append(F.when(k >= n, value).otherwise(F.lit(Decimal("0.00")).cast(MONEY)).alias(f"sc_{n}"))
    return cols
