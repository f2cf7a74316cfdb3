"""Line money measures and derived product/customer attributes.

All money arithmetic stays in decimals.  Every measure is computed exactly
(the products of at most four 2-place factors fit in decimal(35,6)) and rounded
once, halves away from zero, by rounding the exact scaled product at a
negative scale; nothing is rounded twice.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Price band break points (unit price): below 50, below 300, the rest.
PRICE_BANDS = [(50, "Ekonomik"), (300, "Mesatar")]
PRICE_BAND_TOP = "Premium"

# Age groups by completed years: below 25, below 60, the rest; unknown birth date.
AGE_GROUPS = [(25, "Rinor"), (60, "I Rritur")]
AGE_GROUP_TOP = "Senior"
AGE_GROUP_UNKNOWN = "I Panjohur"


def _d100() -> Column:
    return F.lit(100).cast("decimal(3,0)")


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _scaled_round(exact: Column, drop_places: int, divisor_places: int) -> Column:
    """round(exact / 10**divisor_places, 2) for an exact decimal product,
    done as an integer-scale rounding so the quotient is never rounded twice.
    The shift by places is a product too, which is exact and takes less time than a quotient."""
    rounded = F.round(exact, -drop_places) if drop_places > 0 else F.round(exact, 0)
    shift = F.lit(Decimal(1).scaleb(-divisor_places))
    return rounded.cast(f"decimal({37 - divisor_places},0)") * shift


def line_measures(quantity="quantity", unit_price="unit_price", discount_pct="discount_pct",
                  tax_rate="tax_rate") -> dict[str, Column]:
    """The five line measures, each decimal(12,2).

    subtotal q*p; discount q*p*d/100; net q*p*(1-d/100); tax net*t/100 and
    total net*(1+t/100) from the unrounded net; a null discount counts as 0.
    """
    q = _c(quantity).cast("decimal(10,0)")
    p = _c(unit_price)
    d = F.coalesce(_c(discount_pct), F.lit(0).cast("decimal(5,2)"))
    t = _c(tax_rate)
    qp = q * p                                  # scale 2, exact
    keep = (_d100() - d)                          # scale 2
    out = {
        "line_subtotal": qp,
        # q*p*d has scale 4; /100 -> cents: round at scale 0, divide by 100
        "line_discount": _scaled_round(qp * d, 0, 2),
        "line_net": _scaled_round(qp * keep, 0, 2),
        # q*p*(100-d)*t has scale 6; /10^4 -> cents: round at scale -2, /10^4
        "line_tax": _scaled_round(qp * keep * t, 2, 4),
        "line_total": _scaled_round(qp * keep * (_d100() + t), 2, 4),
    }
    return {k: v.cast("decimal(12,2)") for k, v in out.items()}


def with_line_measures(df, **cols):
    m = line_measures(**cols)
    return df.select("*", *[v.alias(k) for k, v in m.items()])


def cost_and_profit(quantity: Column, revenue_net: Column, cost_price: Column) -> tuple[Column, Column]:
    """cost_total = round(q*cost, 2); gross_profit = round(net - q*cost, 2);
    both null when the cost is unknown (null propagates)."""
    qc = quantity.cast("decimal(10,0)") * cost_price
    return (F.round(qc, 2).cast("decimal(12,2)"),
            F.round(revenue_net - qc, 2).cast("decimal(12,2)"))


def price_band(unit_price="unit_price") -> Column:
    p = _c(unit_price)
    expr = None
    for bound, label in PRICE_BANDS:
        cond = p < F.lit(bound)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(PRICE_BAND_TOP)


def gross_margin_pct(unit_price="unit_price", cost_price="cost_price") -> Column:
    """(price - cost) / price * 100, 2 places; null for unknown cost or price <= 0."""
    p, c = _c(unit_price), _c(cost_price)
    return (F.when(c.isNull() | (p <= 0), F.lit(None))
            .otherwise(F.round((p - c) * 100 / p, 2))).cast("decimal(10,2)")


def calendar_age_parts(born="birth_date", as_of: Column = None) -> tuple[Column, Column, Column]:
    """Calendar age of ``born`` at ``as_of`` as (months M, days D, years Y).

    M = (y2-y1)*12 + (m2-m1) - (d2 < d1); D = d2 - d1, plus the days of month
    m1 of y1 on a borrow; Y = M div 12.  Month ends are not whole months
    (a 29 February birthday completes its year on 1 March).
    """
    b = _c(born)
    y1, m1, d1 = F.year(b), F.month(b), F.dayofmonth(b)
    y2, m2, d2 = F.year(as_of), F.month(as_of), F.dayofmonth(as_of)
    borrow = (d2 < d1).cast("int")
    months = (y2 - y1) * 12 + (m2 - m1) - borrow
    days = d2 - d1 + borrow * F.dayofmonth(F.last_day(b))
    years = F.floor(months / F.lit(12)).cast("int")
    return months, days, years


def age_group(birth_date="birth_date", as_of: Column = None) -> Column:
    _, _, years = calendar_age_parts(birth_date, as_of)
    expr = F.when(_c(birth_date).isNull(), AGE_GROUP_UNKNOWN)
    for bound, label in AGE_GROUPS:
        expr = expr.when(years < bound, label)
    return expr.otherwise(AGE_GROUP_TOP)


def tenure_years(since="customer_since", as_of: Column = None) -> Column:
    """(Y*365.25 + (M mod 12)*30 + D) / 365.25, one place, halves away from zero.

    Computed in hundredths of a day over 36525 so that the decimal quotient is
    exact to well past the rounding place."""
    months, days, years = calendar_age_parts(since, as_of)
    rem = months - years * 12
    hundredths = (years.cast("decimal(20,0)") * 36525 + rem * 3000 + days * 100).cast("decimal(20,0)")
    return F.round(hundredths / F.lit(36525).cast("decimal(10,0)"), 1).cast("decimal(4,1)")


def full_name(first="first_name", last="last_name") -> Column:
    """first + ' ' + last exactly as stored."""
    return F.concat(_c(first), F.lit(" "), _c(last))
