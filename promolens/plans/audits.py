"""Data audits of the delivered tables, before any cleaning.

They answer: how big is each table, how complete is each column, what do the
numbers look like, which labels and payload keys occur, which rows were
delivered twice, how implausible are the ages and how late do events arrive.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.functions import payload
from promolens.functions.vocab import AGE_UNKNOWN, EVENT_TRANSACTION, TEST_START
from promolens.operators import profiling
from promolens.operators.relational import numbered_sort, preview

PROFILE_COLUMNS = ["id", "age", "gender", "income", "became_member_on"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([profiling.table_shape(df, name) for name, df in tables.items()])


def column_info(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([profiling.column_info(df, name) for name, df in tables.items()])


def null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([profiling.null_counts(df, name) for name, df in tables.items()])


def repeated_rows_report(tables: dict[str, DataFrame], keys: dict[str, list[str]]) -> DataFrame:
    return _union([profiling.repeated_rows(df, keys[name], name) for name, df in tables.items()])


def describe_numeric(offers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Exact summaries of the catalogue's and the profiles' numeric columns."""
    return (profiling.describe_numeric(offers, ["difficulty", "reward", "duration"], "offers")
            .unionByName(profiling.describe_numeric(
                profiles, ["age", "income", "became_member_on"], "profiles")))


def describe_numeric_approx(offers: DataFrame, profiles: DataFrame, events: DataFrame,
                            accuracy: int = 10000) -> DataFrame:
    """As :func:`describe_numeric` with approximate quartiles, plus event hours."""
    return (profiling.describe_numeric(offers, ["difficulty", "reward", "duration"], "offers",
                                       exact=False, accuracy=accuracy)
            .unionByName(profiling.describe_numeric(
                profiles, ["age", "income", "became_member_on"], "profiles", exact=False,
                accuracy=accuracy))
            .unionByName(profiling.describe_numeric(events, ["time"], "offer_events", exact=False,
                                                    accuracy=accuracy)))


def distinct_events(events: DataFrame) -> DataFrame:
    return profiling.distinct_values(events, "event")


def event_type_counts(events: DataFrame) -> DataFrame:
    return profiling.value_counts(events, "event", "n_rows")


def age_histogram(profiles: DataFrame, bins: int = 50) -> DataFrame:
    return profiling.histogram(profiles, "age", bins)


def amount_histogram(events: DataFrame, bins: int = 50) -> DataFrame:
    """Histogram of purchase amounts (each event_id once; rows without amount left out)."""
    rows = (events.where(F.col("event") == EVENT_TRANSACTION).dropDuplicates(["event_id"])
            .select(payload.amount(F.col("value")).alias("amount"))
            .where(F.col("amount").isNotNull()))
    return profiling.histogram(rows, "amount", bins, sum_col="amount")


def oldest_profiles(profiles: DataFrame) -> DataFrame:
    """Every stored profile sorted by age (oldest first, nulls last), ties by id."""
    out = numbered_sort(
        profiles,
        order=[F.col("age").desc_nulls_last(), F.col("id").asc_nulls_last()],
        buckets=[(F.col("age"), False), (F.substring("id", 1, 2), True)])
    return out.select(*PROFILE_COLUMNS, "position")


def profile_preview(profiles: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` stored profiles by id (a top-k, not a full sort)."""
    return preview(profiles, n, order_by=["id"], position="position").select(
        *PROFILE_COLUMNS, "position")


def sentinel_audit(profiles: DataFrame) -> DataFrame:
    return profiling.sentinel_audit(profiles, "age", AGE_UNKNOWN)


def payload_keys(events: DataFrame) -> DataFrame:
    return profiling.payload_keys(events, "value")


def late_arrival_report(events: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """Per test day: events, late events, and the largest and mean logging delay in hours."""
    rows = events.dropDuplicates(["event_id"])
    event_micros = F.unix_micros(F.to_timestamp(F.lit(TEST_START))) + F.col("time") * F.lit(3_600_000_000)
    delay = (F.unix_micros(F.col("logged_at")) - event_micros) / F.lit(3.6e9)
    return (rows.select(F.floor(F.col("time") / 24).cast("int").alias("day"), delay.alias("delay"))
            .groupBy("day").agg(F.count(F.lit(1)).alias("n_events"),
                                F.count_if(F.col("delay") > late_hours).alias("n_late"),
                                F.max("delay").alias("max_delay_hours"),
                                F.avg("delay").alias("mean_delay_hours"))
            .orderBy("day"))


# -- SQL statements of the same results, used to cross-check the jobs ----------

def _numeric_sql(table: str, col: str, exact: bool = True) -> str:
    x = f"CASE WHEN NOT isnan(CAST({col} AS DOUBLE)) THEN CAST({col} AS DOUBLE) END"
    q = (lambda p: f"quantile_cont({x}, {p})") if exact else (lambda p: f"quantile_disc({x}, {p})")
    return (f"SELECT '{table}' AS table_name, '{col}' AS column_name, count({x}) AS count, "
            f"avg({x}) AS mean, stddev_samp({x}) AS std, min({x}) AS min, {q(0.25)} AS q25, "
            f"{q(0.5)} AS q50, {q(0.75)} AS q75, max({x}) AS max FROM {table}")


DESCRIBE_NUMERIC_SQL = "\nUNION ALL\n".join(
    [_numeric_sql("offers", c) for c in ["difficulty", "reward", "duration"]]
    + [_numeric_sql("profiles", c) for c in ["age", "income", "became_member_on"]])

DISTINCT_EVENTS_SQL = "SELECT DISTINCT event FROM offer_events"

EVENT_TYPE_COUNTS_SQL = """
SELECT event, count(*) AS n_rows FROM offer_events WHERE event IS NOT NULL
GROUP BY event ORDER BY n_rows DESC, event
"""

_HISTOGRAM_SQL = """
WITH v AS ({values}),
b AS (SELECT min(v) AS lo, (max(v) - min(v)) / {bins} AS w FROM v),
t AS (SELECT CASE WHEN b.w = 0 THEN 1 ELSE least(CAST(floor((v.v - b.lo) / b.w) AS INTEGER) + 1, {bins}) END
        AS bin, v.* FROM v, b),
c AS (SELECT bin, count(*) AS n{sum_expr} FROM t GROUP BY bin)
SELECT CAST(g.bin AS INTEGER) AS bin, b.lo + (g.bin - 1) * b.w AS lo, b.lo + g.bin * b.w AS hi,
  coalesce(c.n, 0) AS n{sum_out}
FROM range(1, {bins} + 1) g(bin) CROSS JOIN b LEFT JOIN c ON c.bin = g.bin
WHERE b.lo IS NOT NULL ORDER BY bin
"""

AGE_HISTOGRAM_SQL = _HISTOGRAM_SQL.format(
    values="SELECT CAST(age AS DOUBLE) AS v FROM profiles WHERE age IS NOT NULL",
    bins=50, sum_expr="", sum_out="")

AMOUNT_HISTOGRAM_SQL = _HISTOGRAM_SQL.format(
    values="""SELECT CAST(amount AS DOUBLE) AS v, amount FROM (
      SELECT DISTINCT event_id, try_cast(value['amount'] AS DECIMAL(18,2)) AS amount
      FROM offer_events WHERE event = 'transaction') WHERE amount IS NOT NULL""",
    bins=50, sum_expr=", sum(amount) AS total",
    sum_out=", CAST(coalesce(c.total, 0) AS DECIMAL(18,2)) AS total_amount")

OLDEST_PROFILES_SQL = """
SELECT id, age, gender, income, became_member_on,
  row_number() OVER (ORDER BY age DESC NULLS LAST, id) AS position
FROM profiles
"""

PROFILE_PREVIEW_SQL = """
SELECT id, age, gender, income, became_member_on, row_number() OVER (ORDER BY id) AS position
FROM profiles ORDER BY id LIMIT 5
"""

SENTINEL_AUDIT_SQL = """
SELECT column_name, non_null, n_rows FROM (
  SELECT count(id) AS c_id, count(age) AS c_age, count(gender) AS c_gender,
    count(CASE WHEN NOT isnan(income) THEN income END) AS c_income,
    count(became_member_on) AS c_became_member_on, count(*) AS n_rows
  FROM profiles WHERE age = 118)
CROSS JOIN LATERAL (VALUES ('id', c_id), ('age', c_age), ('gender', c_gender),
  ('income', c_income), ('became_member_on', c_became_member_on)) t(column_name, non_null)
"""

PAYLOAD_KEYS_SQL = """
SELECT key, count(*) AS n_rows FROM (
  SELECT unnest(list_distinct(map_keys(value))) AS key FROM offer_events)
GROUP BY key
"""

LATE_ARRIVAL_REPORT_SQL = """
WITH e AS (SELECT DISTINCT event_id, time, logged_at FROM offer_events),
d AS (SELECT CAST(floor(time / 24) AS INTEGER) AS day,
        (epoch_us(logged_at) - epoch_us(TIMESTAMPTZ '2019-09-02 00:00:00+00') - time * 3600000000)
        / 3.6e9 AS delay FROM e)
SELECT day, count(*) AS n_events, count(*) FILTER (WHERE delay > 24) AS n_late,
  max(delay) AS max_delay_hours, avg(delay) AS mean_delay_hours
FROM d GROUP BY day ORDER BY day
"""


def _shape_sqls():
    from promolens.sources.schemas import TABLE_SCHEMAS, TABLE_KEYS

    def present(field):
        name = field.name
        if field.dataType.simpleString() in ("double", "float"):
            return f"count(CASE WHEN NOT isnan({name}) THEN 1 END)"
        return f"count({name})"

    shapes, info, nulls, repeated = [], [], [], []
    for table, schema in TABLE_SCHEMAS.items():
        shapes.append(f"SELECT '{table}' AS table_name, count(*) AS n_rows, "
                      f"CAST({len(schema.fields)} AS INTEGER) AS n_columns FROM {table}")
        for pos, f in enumerate(schema.fields, start=1):
            info.append(f"SELECT '{table}' AS table_name, CAST({pos} AS INTEGER) AS position, "
                        f"'{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
                        f"{present(f)} AS non_null FROM {table}")
            nulls.append(f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, "
                         f"count(*) - {present(f)} AS n_missing FROM {table}")
        keys = ", ".join(TABLE_KEYS[table])
        repeated.append(f"""SELECT '{table}' AS table_name,
  (SELECT count(*) FROM {table}) AS n_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS n_distinct_rows,
  (SELECT count(*) FROM (SELECT DISTINCT {keys} FROM {table})) AS n_distinct_keys,
  (SELECT count(*) FROM (SELECT {keys} FROM (SELECT DISTINCT * FROM {table})
     GROUP BY {keys} HAVING count(*) > 1)) AS n_conflicting_keys""")
    return tuple("\nUNION ALL\n".join(parts) for parts in (shapes, info, nulls, repeated))


TABLE_SHAPES_SQL, COLUMN_INFO_SQL, NULL_COUNTS_SQL, REPEATED_ROWS_REPORT_SQL = _shape_sqls()
