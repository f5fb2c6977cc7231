"""Join patterns: calendar spines and ownership walks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankpulse.functions.columns import as_date, as_ts


def calendar_spine(spark: SparkSession, start, end, grain: str = "day", name: str = "date") -> DataFrame:
    """Every day, hour or month from start to end inclusive.

    A spine over a fixed date range is bounded by the calendar, not by the
    data, so a single generating row is fine.
    """
    if grain == "hour":
        s, e, step = as_ts(start), as_ts(end), F.expr("INTERVAL 1 HOUR")
    elif grain == "month":
        s, e, step = as_date(start), as_date(end), F.expr("INTERVAL 1 MONTH")
    else:
        s, e, step = as_date(start), as_date(end), F.expr("INTERVAL 1 DAY")
    return spark.range(1).select(F.explode(F.sequence(s, e, step)).alias(name))


def linked_accounts(bridge: DataFrame, seed_accounts: DataFrame, hops: int = 2) -> DataFrame:
    """Walk account -> owners -> their accounts, ``hops`` times.

    ``bridge`` has (account_ref, user_ref); ``seed_accounts`` has account_ref.
    Each step is a semi join on distinct keys, so a household never fans out
    into repeated rows. Returns the distinct ownership pairs traversed by the
    last step: every account of every owner reached. A lone owner gives one
    pair; a couple with one account each and one shared account gives four.
    """
    pairs = bridge.select("account_ref", "user_ref").distinct()
    accounts = seed_accounts.select("account_ref").distinct()
    owners = None
    for step in range(hops):
        owners = pairs.join(accounts, "account_ref", "left_semi").select("user_ref").distinct()
        if step < hops - 1:
            accounts = pairs.join(owners, "user_ref", "left_semi").select("account_ref").distinct()
    return pairs.join(owners, "user_ref", "left_semi")


def not_in(df: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """Rows whose ``column`` is not among the one column of ``values``, with SQL's rule for nulls.

    A null among the values makes every comparison unknown, so no row is left; a
    row with a null is left only if there are no values at all. SQL's own NOT IN
    sends all values to every task. Here two numbers about them are enough, and a
    shuffled anti join finds the matches.
    """
    known = values.select(F.col(values.columns[0]).alias("_value")).distinct()
    facts = known.agg(F.count(F.lit(1)).alias("values"), F.count_if(F.col("_value").isNull()).alias("nulls")).first()
    if not facts["values"]:
        return df
    if facts["nulls"]:
        return df.limit(0)
    return df.filter(F.col(column).isNotNull()).join(known, F.col(column) == F.col("_value"), "left_anti")


def last_before(probes: DataFrame, changes: DataFrame, key: str, at: str, changed_at: str, value: str) -> DataFrame:
    """Each probe (key, at) with the ``value`` of the key's last change before ``at``.

    Of changes at the same time, the greatest value counts; without an earlier
    change the value is null. Probes and changes are put into one order by key and
    time, so no probe is paired with every change of its key.
    """
    when = F.col(changed_at).cast("timestamp_ntz")
    log = changes.groupBy(F.col(key), when.alias("_ts")).agg(F.max(value).alias("_value")).select(key, "_ts", F.lit(1).alias("_kind"), "_value")
    asked = probes.select(key, at).distinct()
    rows = asked.select(key, F.col(at).cast("timestamp_ntz").alias("_ts"), F.lit(0).alias("_kind"), F.lit(None).cast(log.schema["_value"].dataType).alias("_value"), at)
    order = Window.partitionBy(key).orderBy("_ts", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    merged = rows.unionByName(log, allowMissingColumns=True).withColumn(value, F.last("_value", ignorenulls=True).over(order))
    return merged.filter(F.col("_kind") == 0).select(key, at, value)
