"""A/B experiments: hash-based arm assignment, per-arm conversion and the pooled z-test."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from growthlens.functions.keys import hash_arm
from growthlens.functions.stats import normal_two_sided_p, pooled_z_test
from growthlens.functions.timeexpr import day_of

CONTROL, TEST = "control", "test"
ZTEST_COLUMNS = [
    "control_visitors",
    "control_conversions",
    "test_visitors",
    "test_conversions",
    "control_rate",
    "test_rate",
    "difference",
    "z_score",
    "p_value",
    "significant",
]

# Standard normal quantiles for a two-sided level of 0.05 and a power of 0.8.
Z_LEVEL = 1.959963984540054
Z_POWER = 0.8416212335729143


def assign_ab_groups(events: DataFrame) -> DataFrame:
    """Every distinct non-null visitor id with a deterministic arm from the MD5 of the id."""
    users = events.where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("customer_unique_id")).distinct()
    return users.withColumn("ab_group", hash_arm("customer_unique_id"))


def ab_arm_summary(sessions: DataFrame, groups: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per arm (and optional extra keys): visitors (sessions, not people), conversions and rate.

    Sessions are first totalled per user with a map-side-combined aggregate,
    so a user with very many sessions adds one row to the join, not many.
    Sessions of users without an arm are left out.
    """
    by = by or []
    per_user = sessions.groupBy("user_id", *by).agg(
        F.count(F.lit(1)).alias("visitors"), F.sum("is_converted").cast("long").alias("conversions")
    )
    j = per_user.join(groups, per_user["user_id"] == groups["customer_unique_id"])
    return (
        j.groupBy(*by, "ab_group")
        .agg(F.sum("visitors").cast("long").alias("visitors"), F.sum("conversions").cast("long").alias("conversions"))
        .withColumn("conversion_rate", F.col("conversions").cast("double") / F.col("visitors").cast("double"))
    )


def _two_arm_row(summary: DataFrame, by: list[str]) -> DataFrame:
    arm = F.col("ab_group")

    def of(kind: str, c: str) -> Column:
        return F.sum(F.when(arm == kind, F.col(c))).cast("long")

    return summary.groupBy(*by).agg(
        of(CONTROL, "visitors").alias("control_visitors"),
        of(CONTROL, "conversions").alias("control_conversions"),
        of(TEST, "visitors").alias("test_visitors"),
        of(TEST, "conversions").alias("test_conversions"),
        F.count_if(arm == CONTROL).alias("_n_control"),
        F.count_if(arm == TEST).alias("_n_test"),
        F.count_if(~arm.isin(CONTROL, TEST)).alias("_n_other"),
    ).where((F.col("_n_control") == 1) & (F.col("_n_test") == 1) & (F.col("_n_other") == 0))


def ab_ztest(summary: DataFrame, alpha: float = 0.05, by: list[str] | None = None) -> DataFrame:
    """Pooled two-proportion z-test of test against control, one row per ``by`` group.

    A group yields a row only when its arms are exactly 'control' and 'test'.
    """
    by = by or []
    return _tested(_two_arm_row(summary, by), alpha, by)


def _tested(row: DataFrame, alpha: float, by: list[str]) -> DataFrame:
    t = pooled_z_test(
        F.col("control_visitors"), F.col("control_conversions"), F.col("test_visitors"), F.col("test_conversions"), alpha
    )
    return row.select(*by, *ZTEST_COLUMNS[:4], *[t[c].alias(c) for c in ZTEST_COLUMNS[4:]])


def conversion_lift(summary: DataFrame) -> DataFrame:
    """Absolute and relative conversion lift of test over control; relative is NULL at a zero control rate."""
    row = _two_arm_row(summary, [])
    cr = F.col("control_conversions").cast("double") / F.col("control_visitors").cast("double")
    tr = F.col("test_conversions").cast("double") / F.col("test_visitors").cast("double")
    return row.select(cr.alias("control_rate"), tr.alias("test_rate")).select(
        "control_rate",
        "test_rate",
        (F.col("test_rate") - F.col("control_rate")).alias("absolute_lift"),
        F.when(F.col("control_rate") != 0, (F.col("test_rate") - F.col("control_rate")) / F.col("control_rate")).alias(
            "relative_lift"
        ),
    )


def required_sessions(summary: DataFrame, lift: float = 0.004) -> DataFrame:
    """Sessions each arm needs to find an absolute conversion ``lift`` over control in four tests out of five.

    For the pooled two-sided test at level 0.05.  No row without control sessions;
    NULL sessions if the lifted rate would exceed 1.
    """
    if lift <= 0:
        raise ValueError(f"lift must be above 0, not {lift}")
    a, b = F.col("control_rate"), F.col("target_rate")
    m = (a + b) / 2
    spread = Z_LEVEL * F.sqrt(2 * m * (1 - m)) + Z_POWER * F.sqrt(a * (1 - a) + b * (1 - b))
    return (
        summary.where(F.col("ab_group") == CONTROL)
        .select(
            F.col("visitors").alias("control_visitors"),
            F.col("conversion_rate").alias("control_rate"),
            F.lit(float(lift)).alias("lift"),
            (F.col("conversion_rate") + F.lit(float(lift))).alias("target_rate"),
        )
        .withColumn("sessions_per_arm", F.when(b <= 1, F.ceil(spread * spread / (lift * lift))).cast("long"))
    )


def revenue_test(groups: DataFrame, orders: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Test whether revenue per person differs between the arms, people without orders included.

    ``orders`` give ``customer_unique_id`` and ``revenue``.  The two-sample z-test
    uses each arm's own variance.  One row if the arms are exactly 'control' and 'test'.
    """
    spent = orders.groupBy("customer_unique_id").agg(F.sum("revenue").alias("_spent"))
    people = groups.join(spent, "customer_unique_id", "left").select(
        "ab_group", F.coalesce("_spent", F.lit(0)).cast("decimal(30,2)").alias("_spent")
    )
    arms = people.groupBy("ab_group").agg(
        F.count(F.lit(1)).alias("people"),
        F.sum("_spent").cast("double").alias("total"),
        F.var_samp(F.col("_spent").cast("double")).alias("variance"),
    )

    def of(kind: str, c: str) -> Column:
        return F.max(F.when(F.col("ab_group") == kind, F.col(c)))

    row = arms.agg(
        *[of(kind, c).alias(f"{kind}_{c}") for kind in (CONTROL, TEST) for c in ("people", "total", "variance")],
        F.count(F.lit(1)).alias("_arms"),
    ).where((F.col("_arms") == 2) & F.col("control_people").isNotNull() & F.col("test_people").isNotNull())
    std_error = F.sqrt(F.col("control_variance") / F.col("control_people") + F.col("test_variance") / F.col("test_people"))
    return (
        row.select(
            "control_people",
            "test_people",
            (F.col("control_total") / F.col("control_people")).alias("control_revenue_per_person"),
            (F.col("test_total") / F.col("test_people")).alias("test_revenue_per_person"),
            std_error.alias("std_error"),
        )
        .withColumn("difference", F.col("test_revenue_per_person") - F.col("control_revenue_per_person"))
        .withColumn("z_score", F.when(F.col("std_error") > 0, F.col("difference") / F.col("std_error")))
        .withColumn("p_value", normal_two_sided_p(F.col("z_score")))
        .select(
            "control_people",
            "test_people",
            "control_revenue_per_person",
            "test_revenue_per_person",
            "difference",
            "std_error",
            "z_score",
            "p_value",
            F.coalesce(F.col("p_value") < alpha, F.lit(False)).alias("significant"),
        )
    )


def arm_shares(groups_raw: DataFrame) -> DataFrame:
    """Assignment rows and share per arm (rows as stored, repeated rows included)."""
    g = groups_raw.where(F.col("ab_group").isNotNull()).groupBy("ab_group").agg(F.count(F.lit(1)).alias("assignments"))
    total = g.agg(F.sum("assignments").alias("_total"))
    # One row per arm on the left and a single total row: tiny whatever the input size.
    return g.crossJoin(F.broadcast(total)).select(
        "ab_group", "assignments", (F.col("assignments") / F.col("_total")).alias("share")
    )


def sequential_ztest_by_day(sessions: DataFrame, groups: DataFrame, alpha: float = 0.05) -> DataFrame:
    """The pooled z-test on all sessions started up to and including each day, one row per day.

    Sessions are totalled per (user, day), joined to arms and summed per day with
    one column per arm.  The running sums then see one row per day, which the
    calendar bounds.  A day gets a row once both arms, and only 'control' and
    'test', have sessions up to it.
    """
    per_user_day = sessions.groupBy("user_id", day_of("session_start_at").alias("date")).agg(
        F.count(F.lit(1)).alias("visitors"), F.sum("is_converted").cast("long").alias("conversions")
    )
    arm = F.col("ab_group")
    daily = (
        per_user_day.join(groups, per_user_day["user_id"] == groups["customer_unique_id"])
        .groupBy("date")
        .agg(
            *[F.sum(F.when(arm == a, F.col(c)).otherwise(0)).alias(f"{a}_{c}") for a in (CONTROL, TEST) for c in ("visitors", "conversions")],
            F.count_if(~arm.isin(CONTROL, TEST)).alias("_other"),
        )
    )
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = daily.select("date", *[F.sum(c).over(so_far).cast("long").alias(c) for c in daily.columns[1:]])
    both = (F.col("control_visitors") > 0) & (F.col("test_visitors") > 0) & (F.col("_other") == 0)
    return _tested(totals.where(both), alpha, ["date"])
