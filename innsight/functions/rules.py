"""Business rules of the hotel as Spark Column expressions.

Each rule is a pure function from Columns to a Column, so it is evaluated
inside whole-stage code generation over whole tables at once; a single
guest's value is then just a filter on the result. No Python runs per row.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Loyalty tiers by total spending: (tier, lowest spending of the tier), highest first.
TIER_THRESHOLDS = (("Platinum", 50000), ("Gold", 20000), ("Silver", 5000))
# Rank of each tier; anything else (unknown or null) ranks as Bronze.
TIER_RANK = {"Bronze": 0, "Silver": 1, "Gold": 2, "Platinum": 3}
# One-time bonus points for an upgrade into a tier.
TIER_UPGRADE_BONUS = {"Platinum": 2000, "Gold": 1000, "Silver": 500}
# Discount percent granted by the stored tier.
TIER_DISCOUNT_PCT = {"Platinum": 15, "Gold": 10, "Silver": 5}
# Points multipliers: per ten spent (loyalty rule) and per hundred posted (payment posting).
POINTS_PER_TEN_MULTIPLIER = {"Platinum": "2.0", "Gold": "1.5", "Silver": "1.25"}
POSTING_MULTIPLIER = {"Platinum": "2", "Gold": "1.5", "Silver": "1.2"}
# Season factor by month of the night, and the weekend factor for Friday and Saturday nights.
SEASON_HIGH_MONTHS, SEASON_HIGH = (6, 7, 8, 12), "1.20"
SEASON_LOW_MONTHS, SEASON_LOW = (1, 2, 11), "0.90"
WEEKEND_FACTOR = "1.15"
# Maintenance SLA: hours after which a request is breached, and the at-risk bands.
SLA_BREACH_HOURS = {"Critical": 4, "High": 12, "Medium": 24, "Low": 48}
SLA_AT_RISK_HOURS = {"Critical": 2, "High": 8}
# Cancellation refund share by days left before check-in: (lowest days, share), first match wins.
REFUND_SCHEDULE = ((8, "1.00"), (3, "0.75"), (1, "0.50"), (0, "0.25"))
# Reservation statuses, in their canonical spelling.
RESERVATION_STATUSES = ("Pending", "Confirmed", "CheckedIn", "CheckedOut", "Cancelled", "NoShow")
# Tax rate applied to the net bill.
TAX_RATE = "0.10"


def dec(value, precision: int = 10, scale: int = 2) -> Column:
    """A decimal literal of an exact type (avoids float rounding)."""
    return F.lit(Decimal(str(value))).cast(f"decimal({precision},{scale})")


def money(col: Column) -> Column:
    """Round half-up to cents as DECIMAL(10,2)."""
    return col.cast("decimal(10,2)")


def stripped(col: Column) -> Column:
    """Text without white space at its ends, tabs and line breaks included."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def norm_status(col: Column) -> Column:
    """Status text compared trimmed and case-insensitively."""
    return F.lower(F.trim(col))


def status_in(col: Column, *names: str) -> Column:
    """True when a status matches one of ``names`` ignoring case and surrounding spaces."""
    return norm_status(col).isin([n.lower() for n in names])


def canonical_status(col: Column, names=RESERVATION_STATUSES) -> Column:
    """The canonical spelling of a status text, or null when it is none of ``names``."""
    key = norm_status(col)
    out = F.lit(None).cast("string")
    for n in reversed(names):
        out = F.when(key == n.lower(), F.lit(n)).otherwise(out)
    return out


def full_name(first: Column, last: Column) -> Column:
    """first + ' ' + last; null if either part is null."""
    return F.concat(first, F.lit(" "), last)


def tier_from_spending(spending: Column) -> Column:
    """Tier implied by total spending; null spending counts as 0."""
    s = F.coalesce(spending, F.lit(0))
    out = F.lit("Bronze")
    for tier, low in reversed(TIER_THRESHOLDS):
        out = F.when(s >= low, F.lit(tier)).otherwise(out)
    return out


def tier_rank(tier: Column) -> Column:
    """0 Bronze .. 3 Platinum; unknown or null tiers rank 0."""
    out = F.lit(0)
    for name, rank in TIER_RANK.items():
        if rank:
            out = F.when(tier == name, F.lit(rank)).otherwise(out)
    return out


def tier_of_rank(rank: Column) -> Column:
    """The tier that has a rank of :func:`tier_rank`."""
    return F.element_at(F.array(*[F.lit(name) for name in TIER_RANK]), (rank + 1).cast("int"))


def next_tier(tier: Column) -> Column:
    order = ["Bronze", "Silver", "Gold", "Platinum"]
    out = F.lit(None).cast("string")
    for cur, nxt in zip(order, order[1:]):
        out = F.when(tier == cur, F.lit(nxt)).otherwise(out)
    return out


def tier_threshold(tier: Column) -> Column:
    out = F.lit(None).cast("int")
    for name, low in TIER_THRESHOLDS:
        out = F.when(tier == name, F.lit(low)).otherwise(out)
    return out


def upgrade_bonus(tier: Column) -> Column:
    out = F.lit(0)
    for name, pts in TIER_UPGRADE_BONUS.items():
        out = F.when(tier == name, F.lit(pts)).otherwise(out)
    return out


def tier_discount_pct(tier: Column) -> Column:
    """Discount percent (integer) for a stored tier, exact text match."""
    out = F.lit(0)
    for name, pct in TIER_DISCOUNT_PCT.items():
        out = F.when(tier == name, F.lit(pct)).otherwise(out)
    return out


def tier_discount_rate(tier: Column, room_charge: Column) -> Column:
    """Tier discount plus 2 points for a room charge of 1000 or more, DECIMAL(5,2)."""
    size = F.when(room_charge >= 1000, F.lit(2)).otherwise(F.lit(0))
    return (tier_discount_pct(tier) + size).cast("decimal(5,2)")


def customer_discount_rate(tier: Column, points: Column, amount: Column) -> Column:
    """Personal discount: tier part + loyalty-points part + bill-size part, capped at 25."""
    p = F.coalesce(points, F.lit(0))
    points_part = F.when(p >= 5000, F.lit(5)).otherwise((p / 1000).cast("int"))
    size = F.when(amount >= 1000, F.lit(2)).otherwise(F.lit(0))
    return F.least(F.lit(25), tier_discount_pct(tier) + points_part + size).cast("decimal(5,2)")


def _multiplier(tier: Column, table: dict, default: str) -> Column:
    out = dec(default, 3, 2)
    for name, m in table.items():
        out = F.when(tier == name, dec(m, 3, 2)).otherwise(out)
    return out


def loyalty_points(amount: Column, tier: Column) -> Column:
    """Points per ten spent times the tier multiplier, plus a large-payment bonus."""
    base = F.floor(F.floor(amount / 10) * _multiplier(tier, POINTS_PER_TEN_MULTIPLIER, "1.0"))
    bonus = F.when(amount >= 1000, F.lit(100)).when(amount >= 500, F.lit(50)).otherwise(F.lit(0))
    return (base + bonus).cast("int")


def posting_points(amount: Column, tier: Column) -> Column:
    """Points awarded when a payment is posted: ten per whole hundred, times the tier multiplier."""
    return (F.floor(amount / 100) * 10 * _multiplier(tier, POSTING_MULTIPLIER, "1")).cast("int")


def season_factor(night: Column) -> Column:
    m = F.month(night)
    return (F.when(m.isin(*SEASON_HIGH_MONTHS), dec(SEASON_HIGH, 3, 2))
            .when(m.isin(*SEASON_LOW_MONTHS), dec(SEASON_LOW, 3, 2))
            .otherwise(dec("1.00", 3, 2)))


def weekend_factor(night: Column) -> Column:
    """1.15 on Friday and Saturday nights (dayofweek 6 and 7, Sunday = 1)."""
    return F.when(F.dayofweek(night).isin(6, 7), dec(WEEKEND_FACTOR, 3, 2)).otherwise(dec("1.00", 3, 2))


def night_rate(base_price: Column, night: Column) -> Column:
    """Price of one night, rounded half-up to cents."""
    return money(base_price * season_factor(night) * weekend_factor(night))


def sla_status(priority: Column, status: Column, hours: Column) -> Column:
    """Service-level status of a maintenance request after ``hours`` elapsed."""
    breached = None
    for p, h in SLA_BREACH_HOURS.items():
        cond = (priority == p) & (hours > h)
        breached = cond if breached is None else (breached | cond)
    at_risk = None
    for p, h in SLA_AT_RISK_HOURS.items():
        cond = (priority == p) & (hours > h)
        at_risk = cond if at_risk is None else (at_risk | cond)
    return (F.when(status == "Completed", F.lit("Completed"))
            .when(F.coalesce(breached, F.lit(False)), F.lit("SLA Breached"))
            .when(F.coalesce(at_risk, F.lit(False)), F.lit("At Risk"))
            .otherwise(F.lit("On Track")))


def refund_pct(days_before: Column) -> Column:
    """Share of the paid amount refunded on cancellation, DECIMAL(3,2)."""
    out = dec("0.00", 3, 2)
    for low, share in reversed(REFUND_SCHEDULE):
        out = F.when(days_before >= low, dec(share, 3, 2)).otherwise(out)
    return out


def payment_status(paid: Column, total: Column) -> Column:
    """Paid / Partial / Unpaid; a null comparison falls to the next case."""
    return (F.when(paid >= total, F.lit("Paid"))
            .when(paid > 0, F.lit("Partial"))
            .otherwise(F.lit("Unpaid")))


def collection_priority(balance: Column) -> Column:
    return (F.when(balance >= 1000, F.lit("High"))
            .when(balance >= 500, F.lit("Medium"))
            .otherwise(F.lit("Low")))


def tax_on(net: Column) -> Column:
    """Tax on a net amount, rounded half-up to cents."""
    return money(net * dec(TAX_RATE, 3, 2))
