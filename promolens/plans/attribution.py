"""Offer attribution: validity windows, funnels, in-window and baseline spend.

An offer receipt opens a validity window ``[start_h, end_h]`` (hours since the
test began). Views and completions of the same person and offer inside the
window, and before the same offer is sent again, belong to that receipt. A
customer is *influenced* when they viewed the offer no later than they
completed it.

Scale notes. Receipts, views and completions are first reduced to one row per
person, offer and hour. Each hour then carries the newest receipt up to it, and
purchases meet influence intervals in a running count of open intervals, so
neither needs a range join, and even a very busy shared account brings no more rows
into one window than the log has hours. Only spending per window joins by range,
keyed by person and a stretch of days, so long that a window is copied into few of them.
Offer events and purchases are each dealt by person once, and every later step per receipt,
window or hour keeps the person in its key, so that it finds its rows in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promolens import DEFAULT_AS_OF
from promolens.functions import payload
from promolens.functions.bins import encode
from promolens.functions.vocab import CHANNELS, EVENT_COMPLETED, EVENT_RECEIVED, EVENT_VIEWED, OFFER_TYPES
from promolens.plans.cleaning import CLEAN_PROFILES_SQL, clean_profiles
from promolens.plans.events import hourly_purchases, offer_log, purchases

HOURS_PER_BUCKET = 120
SEGMENT = ["gender", "age_group", "income_range"]


def _catalogue(offers: DataFrame) -> DataFrame:
    return offers.select(
        F.col("id").alias("offer_key"), "offer_type", "difficulty", "reward", "duration",
        "channels")


def receipt_hours(log: DataFrame, offers: DataFrame) -> DataFrame:
    """One row per person, offer and hour with a receipt: what followed, and the neighbouring receipts.

    ``log`` comes from :func:`promolens.plans.events.offer_log`. A view or completion
    belongs to the newest receipt up to its hour, if it is still valid then. Of several
    receipts in an hour (``receipt_ids``, in order) the last one gets the responses.
    """
    is_a, pair = lambda label: F.col("event") == label, ["person", "offer_key"]
    # Only what the hours are made of is shuffled: no labels, and ids of receipts alone.
    hours = (log.select(*pair, "time", F.when(is_a(EVENT_RECEIVED), F.col("event_id")).alias("receipt_id"),
                        is_a(EVENT_VIEWED).alias("has_view"), is_a(EVENT_COMPLETED).alias("has_complete"))
             .repartition("person").groupBy(*pair, "time").agg(
                 F.sort_array(F.collect_set("receipt_id")).alias("receipt_ids"), F.max(F.col("receipt_id").isNotNull()).alias("received"),
                 F.max("has_view").alias("has_view"), F.max("has_complete").alias("has_complete")))
    newest = F.last(F.when(F.col("received"), F.col("time")), ignorenulls=True).over(
        Window.partitionBy(*pair).orderBy("time").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    end_h = lambda start: (start + F.col("duration") * F.lit(24)).cast("long")
    valid, receipt = F.col("time") <= end_h(F.col("start_h")), Window.partitionBy(*pair, "start_h")
    spans = (hours.withColumn("start_h", newest).where(F.col("start_h").isNotNull())
             .join(offers.select(F.col("id").alias("offer_key"), "duration"), "offer_key")
             .withColumns({"view_h": F.min(F.when(F.col("has_view") & valid, F.col("time"))).over(receipt),
                           "complete_h": F.min(F.when(F.col("has_complete") & valid, F.col("time"))).over(receipt)})
             .where(F.col("time") == F.col("start_h")))
    order = Window.partitionBy(*pair).orderBy("start_h")
    return spans.select(*pair, "start_h", end_h(F.col("start_h")).alias("end_h"), "receipt_ids", "view_h", "complete_h",
                        F.lead("start_h").over(order).alias("next_h"), end_h(F.lag("start_h").over(order)).alias("prev_end_h"))


def receipts_with_funnel(log: DataFrame, offers: DataFrame) -> DataFrame:
    """Every receipt of a catalogue offer: its window, its neighbours, its offer's attributes and its funnel.

    ``next_receipt_h`` is the next receipt of the same person and offer in
    ``(time, event_id)`` order, and ``prev_end_h`` the end of the previous one.
    """
    hours = receipt_hours(log, offers).where(F.col("person").isNotNull())
    receipts = hours.select("*", F.posexplode("receipt_ids").alias("place", "receipt_id"))
    first, last = F.col("place") == 0, F.col("place") == F.size("receipt_ids") - 1
    view_h, complete_h = (F.when(last, F.col(c)) for c in ("view_h", "complete_h"))
    return receipts.join(_catalogue(offers), "offer_key").select(
        "receipt_id", "person", "offer_key", "offer_type", "start_h", "end_h",
        F.when(last, F.col("next_h")).otherwise(F.col("start_h")).alias("next_receipt_h"),
        F.when(first, F.col("prev_end_h")).otherwise(F.col("end_h")).alias("prev_end_h"),
        (~first | F.col("prev_end_h").isNotNull()).alias("resent"), "difficulty", "reward", "channels",
        view_h.alias("view_h"), complete_h.alias("complete_h"),
        view_h.isNotNull().alias("viewed"), complete_h.isNotNull().alias("completed"),
        F.coalesce(view_h <= complete_h, F.lit(False)).alias("influenced"))


FUNNEL = ["receipt_id", "person", "offer_key", "view_h", "complete_h", "viewed", "completed", "influenced"]


def receipt_windows(events: DataFrame, offers: DataFrame) -> DataFrame:
    """Receipts of catalogue offers with their window, neighbours and offer attributes."""
    return receipts_with_funnel(offer_log(events, [EVENT_RECEIVED]), offers).drop(*FUNNEL[3:])


def offer_windows(events: DataFrame, offers: DataFrame) -> DataFrame:
    """One validity window per receipt of a catalogue offer."""
    return receipt_windows(events, offers).select(
        "receipt_id", "person", "offer_key", "offer_type", "start_h", "end_h", "next_receipt_h")


def funnel_with_offer(events: DataFrame, offers: DataFrame) -> DataFrame:
    """The funnel beside each receipt's window and offer attributes."""
    return receipts_with_funnel(offer_log(events), offers)


def offer_funnel(events: DataFrame, offers: DataFrame) -> DataFrame:
    """Per receipt: view_h, complete_h and whether the customer was influenced."""
    return funnel_with_offer(events, offers).select(*FUNNEL)


def _buckets(lo: Column, hi: Column) -> Column:
    return F.explode_outer(F.sequence(F.floor(lo / HOURS_PER_BUCKET).cast("long"),
                                      F.floor(hi / HOURS_PER_BUCKET).cast("long")))


def purchases_in_intervals(intervals: DataFrame, hourly: DataFrame,
                           extra: tuple[str, ...] = (), how: str = "inner") -> DataFrame:
    """Hourly purchases of each interval's person with ``lo <= time <= hi``.

    ``intervals`` has ``interval_id, person, lo, hi`` (plus ``extra`` columns
    carried through); ``hourly`` comes from :func:`hourly_purchases`. A person's
    hours are kept in buckets of ``HOURS_PER_BUCKET`` hours, so the range test only
    compares an interval with a few days, and both sides stay dealt by person. With ``how="left"``
    an interval without purchases also has rows, with nulls in place of the purchase.
    """
    iv = intervals if how == "left" else intervals.where(F.col("lo") <= F.col("hi"))
    iv = iv.select("interval_id", "person", "lo", "hi", *extra, _buckets(F.col("lo"), F.col("hi")).alias("bucket"))
    bucket = F.floor(F.col("time") / HOURS_PER_BUCKET).cast("long").alias("bucket")
    bought = hourly.where(F.col("time").isNotNull()).groupBy("person", bucket).agg(
        F.collect_list(F.struct("time", "n_purchases", "amount")).alias("hours"))
    buckets = F.map_from_entries(F.collect_list(F.struct("bucket", "hours"))).alias("_bought")
    inside = F.filter(F.element_at("_bought", F.col("bucket")), lambda h: h["time"].between(F.col("lo"), F.col("hi")))
    unfold = F.inline_outer if how == "left" else F.inline
    return iv.join(bought.groupBy("person").agg(buckets), "person", how).select("interval_id", "person", *extra, unfold(inside))


def window_spend(events: DataFrame, offers: DataFrame) -> DataFrame:
    """Spend inside each window, and the first hour it reaches the offer's difficulty."""
    intervals = receipt_windows(events, offers).select(
        F.col("receipt_id").alias("interval_id"), "person", F.col("start_h").alias("lo"), F.col("end_h").alias("hi"),
        "offer_key", "difficulty")
    hits = purchases_in_intervals(intervals, hourly_purchases(events), extra=("offer_key", "difficulty"), how="left")
    # Each window holds at most one row per hour here, so this window is small.
    running = hits.withColumn("cum", F.sum("amount").over(
        Window.partitionBy("person", "interval_id").orderBy("time")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return running.groupBy("person", F.col("interval_id").alias("receipt_id"), "offer_key", "difficulty").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast(payload.MONEY).alias("spend"),
        F.coalesce(F.sum("n_purchases"), F.lit(0)).cast("long").alias("n_purchases"),
        F.min(F.when((F.col("difficulty") > 0) & (F.col("cum") >= F.col("difficulty")),
                     F.col("time"))).alias("reached_h")).select(
        "receipt_id", "person", "offer_key", "difficulty", "spend", "n_purchases", "reached_h")


def influence_intervals(funnel: DataFrame, *extra: str) -> DataFrame:
    """``[view_h, complete_h]`` per viewed receipt, or ``[view_h, end_h]`` without a
    completion; empty (dropped) when the completion came before the view.

    ``funnel`` needs ``receipt_id, person, view_h, complete_h, end_h``; ``extra`` columns are carried through.
    """
    hi = F.coalesce(F.col("complete_h"), F.col("end_h"))
    return (funnel.where(F.col("viewed"))
            .select(F.col("receipt_id").alias("interval_id"), "person",
                    F.col("view_h").alias("lo"), hi.alias("hi"), *extra)
            .where(F.col("lo") <= F.col("hi")))


def influence_timeline(events: DataFrame, intervals: DataFrame) -> DataFrame:
    """Per person and hour in which they bought something or an interval began or ended: the purchases, and
    ``influenced``, true inside any of the person's intervals until the next such hour.

    Each interval opens at ``lo`` and closes after ``hi``; a running count tells how many are open.
    """
    steps = intervals.select("person", F.inline(F.array(
        F.struct(F.col("lo").alias("time"), F.lit(1).alias("step")), F.struct((F.col("hi") + 1).alias("time"), F.lit(-1).alias("step")))))
    timeline = (purchases(events).select("person", "time", F.lit(0).alias("step"), "amount", F.lit(1).alias("bought"))
                .unionByName(steps, allowMissingColumns=True)
                .groupBy("person", "time").agg(F.sum("step").alias("step"), F.count("bought").alias("n_purchases"),
                                               F.sum("amount").cast(payload.MONEY).alias("amount")))
    opened = F.sum("step").over(Window.partitionBy("person").orderBy("time")
                                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return timeline.withColumn("influenced", opened > 0).drop("step")


def purchases_by_influence(events: DataFrame, intervals: DataFrame) -> DataFrame:
    """Purchases per person and hour, with ``influenced`` true inside any of the person's intervals."""
    return influence_timeline(events, intervals).where("n_purchases > 0")


def baseline_purchases(events: DataFrame, offers: DataFrame) -> DataFrame:
    """Hourly purchase rows that fall inside no influence interval of their person."""
    funnel = receipt_hours(offer_log(events), offers).select(
        F.element_at("receipt_ids", -1).alias("receipt_id"), "person", "view_h", "complete_h", "end_h", F.col("view_h").isNotNull().alias("viewed"))
    return purchases_by_influence(events, influence_intervals(funnel)).where(~F.col("influenced")).drop("influenced")


def segments(profiles: DataFrame, as_of: str) -> DataFrame:
    return clean_profiles(profiles, as_of).select("person", *SEGMENT, "member_type")


def baseline_spend(events: DataFrame, offers: DataFrame, profiles: DataFrame,
                   as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Purchases outside any offer's influence, per (gender, age group, income range).

    Customers without a clean profile form one group whose segment is all null.
    """
    base = baseline_purchases(events, offers).join(segments(profiles, as_of), "person", "left")
    return (base.groupBy(*SEGMENT)
            .agg(F.sum("n_purchases").cast("long").alias("n_purchases"),
                 F.sum("amount").cast(payload.MONEY).alias("total_amount"),
                 F.countDistinct("person").alias("n_customers")))


def _rates(df: DataFrame, by: list[str]) -> DataFrame:
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_receipts"),
        F.count_if(F.col("viewed")).alias("n_viewed"),
        F.count_if(F.col("completed")).alias("n_completed"),
        F.count_if(F.col("influenced")).alias("n_influenced"))
    return agg.withColumns({
        "view_rate": F.col("n_viewed") / F.col("n_receipts"),
        "completion_rate": F.col("n_completed") / F.col("n_receipts"),
        "influence_rate": F.col("n_influenced") / F.col("n_receipts")})


def segment_response_rates(events: DataFrame, offers: DataFrame, profiles: DataFrame,
                           as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """View, completion and influence rates by segment and offer type code."""
    funnel = funnel_with_offer(events, offers).withColumn(
        "offer_type", encode(F.col("offer_type"), OFFER_TYPES).cast("int"))
    seg = funnel.join(segments(profiles, as_of), "person")
    return _rates(seg, [*SEGMENT, "offer_type"])


def recommend_offer(events: DataFrame, offers: DataFrame, profiles: DataFrame,
                    as_of: str = DEFAULT_AS_OF, min_support: int = 30) -> DataFrame:
    """Per clean customer: the offer with the best influence rate in their segment
    (among offers with at least ``min_support`` receipts there), else overall.

    The per-segment and overall tables hold one row per (segment, offer) and
    per offer; they are joined to the customers by a checked broadcast, with
    null-safe equality so null bins match null bins.
    """
    people = segments(profiles, as_of)
    funnel = funnel_with_offer(events, offers).select("person", "offer_key", "influenced")
    rec = funnel.join(people, "person")
    by_seg = (rec.groupBy(*SEGMENT, "offer_key")
              .agg(F.count(F.lit(1)).alias("n_receipts"),
                   F.count_if(F.col("influenced")).alias("n_influenced"))
              .where(F.col("n_receipts") >= min_support)
              .withColumn("influence_rate", F.col("n_influenced") / F.col("n_receipts")))
    best_seg = (by_seg.withColumn("_r", F.row_number().over(
        Window.partitionBy(*SEGMENT).orderBy(F.col("influence_rate").desc(), F.col("offer_key"))))
        .where("_r = 1").drop("_r", "n_influenced"))
    overall = (rec.groupBy("offer_key")
               .agg(F.count(F.lit(1)).alias("n_receipts"),
                    F.count_if(F.col("influenced")).alias("n_influenced"))
               .withColumn("influence_rate", F.col("n_influenced") / F.col("n_receipts")))
    best_all = (overall.orderBy(F.col("influence_rate").desc(), F.col("offer_key")).limit(1)
                .select(F.col("offer_key").alias("all_offer_key"),
                        F.col("influence_rate").alias("all_rate"),
                        F.col("n_receipts").alias("all_n")))
    s = best_seg.alias("s")
    p = people.alias("p")
    cond = None
    for c in SEGMENT:
        term = F.col(f"p.{c}").eqNullSafe(F.col(f"s.{c}"))
        cond = term if cond is None else cond & term
    # An outer join keeps every customer when there are no receipts to learn from.
    joined = p.join(s, cond, "left").join(F.broadcast(best_all), F.lit(True), "left")
    seg_hit = F.col("s.offer_key").isNotNull()
    return joined.select(
        F.col("p.person").alias("person"),
        F.when(seg_hit, F.col("s.offer_key")).otherwise(F.col("all_offer_key")).alias("offer_key"),
        F.when(seg_hit, F.lit("segment")).otherwise(F.lit("overall")).alias("basis"),
        F.when(seg_hit, F.col("s.influence_rate")).otherwise(F.col("all_rate")).alias("influence_rate"),
        F.when(seg_hit, F.col("s.n_receipts")).otherwise(F.col("all_n")).alias("n_receipts"))


def informational_influence(events: DataFrame, offers: DataFrame) -> DataFrame:
    """Per informational offer: receipts, views, and viewed receipts followed by purchases
    while still valid (``view_h <= time <= end_h``)."""
    info_keys = offers.where(F.col("offer_type") == "informational").select(
        F.col("id").alias("offer_key"))
    funnel = funnel_with_offer(events, offers).where(F.col("offer_type") == "informational")
    # Without a view there is no interval, and so no purchase.
    intervals = funnel.select(F.col("receipt_id").alias("interval_id"), "person", F.col("view_h").alias("lo"),
                              F.col("end_h").alias("hi"), "offer_key", "viewed")
    per = (purchases_in_intervals(intervals, hourly_purchases(events), extra=("offer_key", "viewed"), how="left")
           .groupBy("person", "interval_id", "offer_key", "viewed").agg(F.sum("amount").alias("amount")))
    agg = per.groupBy("offer_key").agg(
        F.count(F.lit(1)).alias("n_receipts"),
        F.count_if(F.col("viewed")).alias("n_viewed"),
        F.count_if(F.col("amount").isNotNull()).alias("n_buying"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(payload.MONEY).alias("amount"))
    counts = ["n_receipts", "n_viewed", "n_buying"]
    return info_keys.join(agg, "offer_key", "left").select(
        "offer_key", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
        F.coalesce("amount", F.lit(0)).cast(payload.MONEY).alias("amount"))


def channel_response_rates(events: DataFrame, offers: DataFrame) -> DataFrame:
    """Receipts, views, completions and influence per channel the offer was sent through."""
    spark = events.sparkSession
    funnel = funnel_with_offer(events, offers)
    per_channel = funnel.select(
        F.explode(F.array_distinct(F.coalesce(F.col("channels"), F.array()))).alias("channel"),
        "viewed", "completed", "influenced").where(F.col("channel").isin(CHANNELS))
    agg = per_channel.groupBy("channel").agg(
        F.count(F.lit(1)).alias("n_receipts"),
        F.count_if(F.col("viewed")).alias("n_viewed"),
        F.count_if(F.col("completed")).alias("n_completed"),
        F.count_if(F.col("influenced")).alias("n_influenced"))
    names = spark.createDataFrame([(c,) for c in CHANNELS], "channel string")
    out = names.join(agg, "channel", "left").fillna(
        0, ["n_receipts", "n_viewed", "n_completed", "n_influenced"])
    return out.select("channel", "n_receipts", "n_viewed", "n_completed", "n_influenced",
                      F.try_divide(F.col("n_viewed").cast("double"), F.col("n_receipts")).alias("view_rate"))


def offer_conversion_latency(events: DataFrame, offers: DataFrame) -> DataFrame:
    """How fast each catalogue offer works: hours to the first view and from view to completion.

    Medians come from counts per whole hour, of which a window has few, so no
    task holds an offer's receipts. Completions that no view came before have no latency.
    """
    funnel = funnel_with_offer(events, offers).select(
        "offer_key", "viewed", "influenced", F.when(F.col("viewed"), F.col("view_h") - F.col("start_h")).alias("to_view"),
        F.when(F.col("influenced"), F.col("complete_h") - F.col("view_h")).alias("to_completion"))
    hours = funnel.groupBy("offer_key", "to_view", "to_completion").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("viewed").alias("viewed"), F.count_if("influenced").alias("influenced"))

    def mean(c: str) -> Column:
        return F.try_divide(F.sum(F.col(c) * F.col("n")).cast("double"), F.sum(F.when(F.col(c).isNotNull(), F.col("n"))))

    per = hours.groupBy("offer_key").agg(
        F.sum("n").alias("n_receipts"), F.sum("viewed").alias("n_viewed"), F.sum("influenced").alias("n_influenced"),
        mean("to_view").alias("mean_hours_to_view"), F.percentile("to_view", F.lit(0.5), F.col("n")).alias("median_hours_to_view"),
        mean("to_completion").alias("mean_hours_view_to_completion"),
        F.percentile("to_completion", F.lit(0.5), F.col("n")).alias("median_hours_view_to_completion"))
    counts = ["n_receipts", "n_viewed", "n_influenced"]
    return offers.select(F.col("id").alias("offer_key"), "offer_type").join(per, "offer_key", "left").select(
        "offer_key", "offer_type", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
        "mean_hours_to_view", "median_hours_to_view", "mean_hours_view_to_completion", "median_hours_view_to_completion")


def offer_resend_overlaps(events: DataFrame, offers: DataFrame) -> DataFrame:
    """Per offer: receipts, customers, resends and resends while the previous copy was valid."""
    windows = receipt_windows(events, offers)
    return windows.groupBy("offer_key").agg(
        F.count(F.lit(1)).alias("n_receipts"),
        F.countDistinct("person").alias("n_customers"),
        F.count_if(F.col("resent")).alias("n_resent"),
        F.count_if(F.col("resent") & (F.col("start_h") <= F.col("prev_end_h"))).alias("n_overlapping"))


def uninfluenced_rewards(events: DataFrame, offers: DataFrame) -> DataFrame:
    """Rewards paid for completions without a prior view (bogo and discount offers)."""
    funnel = funnel_with_offer(events, offers).where(F.col("offer_type").isin("bogo", "discount"))
    agg = funnel.groupBy("offer_key", "reward").agg(
        F.count(F.lit(1)).alias("n_receipts"),
        F.count_if(F.col("completed")).alias("n_completed"),
        F.count_if(F.col("completed") & ~F.col("influenced")).alias("n_uninfluenced"))
    return agg.select("offer_key", "n_receipts", "n_completed", "n_uninfluenced",
                      (F.col("n_uninfluenced") * F.col("reward")).cast("long").alias("rewards_uninfluenced"))


def customer_response_profile(events: DataFrame, offers: DataFrame) -> DataFrame:
    """Per person with a receipt: funnel counts beside all-test purchase totals."""
    funnel = offer_funnel(events, offers)
    counts = funnel.groupBy("person").agg(
        F.count(F.lit(1)).alias("n_receipts"),
        F.count_if(F.col("viewed")).alias("n_viewed"),
        F.count_if(F.col("completed")).alias("n_completed"),
        F.count_if(F.col("influenced")).alias("n_influenced"))
    spend = hourly_purchases(events).groupBy("person").agg(
        F.sum("n_purchases").alias("n_purchases"), F.sum("amount").alias("total_spend"))
    return counts.join(spend, "person", "left").select(
        "person", "n_receipts", "n_viewed", "n_completed", "n_influenced",
        F.coalesce(F.col("n_purchases"), F.lit(0)).cast("long").alias("n_purchases"),
        F.coalesce(F.col("total_spend"), F.lit(0)).cast(payload.MONEY).alias("total_spend"))


def incremental_spend_by_segment(events: DataFrame, offers: DataFrame, profiles: DataFrame,
                                 as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Extra spend offers cause, per segment.

    For each customer the log's hours split into *influenced* hours (inside
    some influence interval) and *baseline* hours. Per segment the spend rate
    per customer-hour is measured in both, and ``incremental_amount`` is
    ``(influenced rate - baseline rate) x influenced hours``: the spend the
    influenced hours brought beyond what the same customers spend anyway.
    Customers without a clean profile form the all-null segment.
    """
    funnel = funnel_with_offer(events, offers)
    log = F.broadcast(events.agg((F.max("time") + 1).alias("log_hours")))
    # A receipt without influence adds an empty interval, so that its customer is counted.
    hi = F.coalesce("complete_h", "end_h")
    has = F.col("viewed") & (F.col("view_h") <= hi)
    intervals = funnel.select("person", F.when(has, F.col("view_h")).otherwise(F.col("start_h")).alias("lo"),
                              F.when(has, hi).otherwise(F.col("start_h") - 1).alias("hi"))
    upcoming = F.lead("time").over(Window.partitionBy("person").orderBy("time"))
    # Overlapping intervals count once, and hours after the end of the log not at all.
    timeline = influence_timeline(events, intervals).withColumn("next", upcoming).crossJoin(log)
    lasted = F.greatest(F.least("next", "log_hours") - F.col("time"), F.lit(0))
    spend = timeline.groupBy("person", "log_hours").agg(
        F.sum(F.when(F.col("influenced"), lasted)).alias("influenced_hours"),
        F.sum(F.when(F.col("influenced"), F.col("amount"))).alias("influenced_amount"),
        F.sum(F.when(~F.col("influenced"), F.col("amount"))).alias("baseline_amount"))
    people = spend.join(segments(profiles, as_of), "person", "left")
    per_person = people.select(
        *SEGMENT, "person",
        F.coalesce(F.col("influenced_hours"), F.lit(0)).alias("influenced_hours"),
        (F.col("log_hours") - F.coalesce(F.col("influenced_hours"), F.lit(0))).alias("baseline_hours"),
        F.coalesce(F.col("influenced_amount"), F.lit(0)).cast("double").alias("influenced_amount"),
        F.coalesce(F.col("baseline_amount"), F.lit(0)).cast("double").alias("baseline_amount"))
    agg = per_person.groupBy(*SEGMENT).agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.sum("influenced_hours").alias("influenced_hours"),
        F.sum("baseline_hours").alias("baseline_hours"),
        F.sum("influenced_amount").alias("influenced_amount"),
        F.sum("baseline_amount").alias("baseline_amount"))
    in_rate = F.try_divide(F.col("influenced_amount"), F.col("influenced_hours"))
    out_rate = F.try_divide(F.col("baseline_amount"), F.col("baseline_hours"))
    return agg.select(
        *SEGMENT, "n_customers", "influenced_hours", "baseline_hours",
        F.bround("influenced_amount", 2).alias("influenced_amount"),
        F.bround("baseline_amount", 2).alias("baseline_amount"),
        in_rate.alias("influenced_rate_per_hour"), out_rate.alias("baseline_rate_per_hour"),
        F.bround((in_rate - F.coalesce(out_rate, F.lit(0.0))) * F.col("influenced_hours"), 2)
        .alias("incremental_amount"))


# -- SQL statements of the same results, used to cross-check the jobs ----------

_OFFER_KEY_SQL = "coalesce(value['offer_id'], value['offer id'])"

PURCHASES_SQL = """
SELECT DISTINCT event_id, person, time, try_cast(value['amount'] AS DECIMAL(18,2)) AS amount
FROM offer_events WHERE event = 'transaction'
"""

WINDOWS_CORE_SQL = f"""
SELECT r.event_id AS receipt_id, r.person, r.offer_key, o.offer_type, r.time AS start_h,
  CAST(trunc(r.time + o.duration * 24) AS BIGINT) AS end_h,
  lead(r.time) OVER (PARTITION BY r.person, r.offer_key ORDER BY r.time, r.event_id) AS next_receipt_h,
  lag(CAST(trunc(r.time + o.duration * 24) AS BIGINT))
    OVER (PARTITION BY r.person, r.offer_key ORDER BY r.time, r.event_id) AS prev_end_h,
  row_number() OVER (PARTITION BY r.person, r.offer_key ORDER BY r.time, r.event_id) > 1 AS resent,
  o.difficulty, o.reward, o.channels
FROM (SELECT DISTINCT event_id, person, time, {_OFFER_KEY_SQL} AS offer_key
      FROM offer_events WHERE event = 'offer received') r
JOIN offers o ON o.id = r.offer_key
"""

OFFER_WINDOWS_SQL = f"""
SELECT receipt_id, person, offer_key, offer_type, start_h, end_h, next_receipt_h
FROM ({WINDOWS_CORE_SQL})
"""

FUNNEL_CORE_SQL = f"""
WITH w AS ({WINDOWS_CORE_SQL}),
e AS (SELECT DISTINCT event_id, person, event, time, {_OFFER_KEY_SQL} AS offer_key
      FROM offer_events WHERE event IN ('offer viewed', 'offer completed')),
m AS (
  SELECT w.receipt_id,
    min(CASE WHEN e.event = 'offer viewed' THEN e.time END) AS view_h,
    min(CASE WHEN e.event = 'offer completed' THEN e.time END) AS complete_h
  FROM w LEFT JOIN e ON e.person = w.person AND e.offer_key = w.offer_key
    AND e.time BETWEEN w.start_h AND w.end_h
    AND (w.next_receipt_h IS NULL OR e.time < w.next_receipt_h)
  GROUP BY w.receipt_id)
SELECT w.*, m.view_h, m.complete_h, m.view_h IS NOT NULL AS viewed,
  m.complete_h IS NOT NULL AS completed, coalesce(m.view_h <= m.complete_h, false) AS influenced
FROM w JOIN m USING (receipt_id)
"""

OFFER_FUNNEL_SQL = f"""
SELECT receipt_id, person, offer_key, view_h, complete_h, viewed, completed, influenced
FROM ({FUNNEL_CORE_SQL})
"""

WINDOW_SPEND_SQL = f"""
WITH w AS ({WINDOWS_CORE_SQL}),
p AS ({PURCHASES_SQL}),
h AS (SELECT w.receipt_id, p.time, sum(p.amount) AS amt, count(*) AS n
      FROM w JOIN p ON p.person = w.person AND p.time BETWEEN w.start_h AND w.end_h
      GROUP BY w.receipt_id, p.time),
c AS (SELECT *, sum(amt) OVER (PARTITION BY receipt_id ORDER BY time) AS cum FROM h),
a AS (SELECT c.receipt_id, sum(c.amt) AS spend, sum(c.n) AS n_purchases,
        min(CASE WHEN w.difficulty > 0 AND c.cum >= w.difficulty THEN c.time END) AS reached_h
      FROM c JOIN w USING (receipt_id) GROUP BY c.receipt_id)
SELECT w.receipt_id, w.person, w.offer_key, w.difficulty,
  CAST(coalesce(a.spend, 0) AS DECIMAL(18,2)) AS spend,
  CAST(coalesce(a.n_purchases, 0) AS BIGINT) AS n_purchases, a.reached_h
FROM w LEFT JOIN a USING (receipt_id)
"""

BASELINE_ROWS_SQL = f"""
WITH f AS ({FUNNEL_CORE_SQL}),
iv AS (SELECT person, view_h AS lo, coalesce(complete_h, end_h) AS hi FROM f
       WHERE viewed AND view_h <= coalesce(complete_h, end_h)),
p AS ({PURCHASES_SQL})
SELECT p.* FROM p
WHERE NOT EXISTS (SELECT 1 FROM iv WHERE iv.person = p.person AND p.time BETWEEN iv.lo AND iv.hi)
"""

BASELINE_SPEND_SQL = f"""
WITH b AS ({BASELINE_ROWS_SQL}),
cp AS ({CLEAN_PROFILES_SQL})
SELECT cp.gender, cp.age_group, cp.income_range, count(*) AS n_purchases,
  CAST(sum(b.amount) AS DECIMAL(18,2)) AS total_amount, count(DISTINCT b.person) AS n_customers
FROM b LEFT JOIN cp ON cp.person = b.person
GROUP BY cp.gender, cp.age_group, cp.income_range
"""

SEGMENT_RESPONSE_RATES_SQL = f"""
WITH f AS ({FUNNEL_CORE_SQL}),
cp AS ({CLEAN_PROFILES_SQL})
SELECT cp.gender, cp.age_group, cp.income_range,
  CASE f.offer_type WHEN 'bogo' THEN 1 WHEN 'discount' THEN 2 WHEN 'informational' THEN 3 END AS offer_type,
  count(*) AS n_receipts, count(*) FILTER (WHERE viewed) AS n_viewed,
  count(*) FILTER (WHERE completed) AS n_completed, count(*) FILTER (WHERE influenced) AS n_influenced,
  count(*) FILTER (WHERE viewed) / count(*) AS view_rate,
  count(*) FILTER (WHERE completed) / count(*) AS completion_rate,
  count(*) FILTER (WHERE influenced) / count(*) AS influence_rate
FROM f JOIN cp ON cp.person = f.person
GROUP BY ALL
"""

RECOMMEND_OFFER_SQL = f"""
WITH f AS ({FUNNEL_CORE_SQL}),
cp AS ({CLEAN_PROFILES_SQL}),
r AS (SELECT cp.gender, cp.age_group, cp.income_range, f.offer_key, f.influenced
      FROM f JOIN cp ON cp.person = f.person),
s AS (SELECT gender, age_group, income_range, offer_key, count(*) AS n_receipts,
        count(*) FILTER (WHERE influenced) / count(*) AS influence_rate
      FROM r GROUP BY ALL HAVING count(*) >= 30),
sb AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY gender, age_group, income_range
        ORDER BY influence_rate DESC, offer_key) AS rn FROM s) WHERE rn = 1),
ob AS (SELECT offer_key, count(*) AS n_receipts,
         count(*) FILTER (WHERE influenced) / count(*) AS influence_rate
       FROM r GROUP BY offer_key ORDER BY influence_rate DESC, offer_key LIMIT 1)
SELECT cp.person, coalesce(sb.offer_key, ob.offer_key) AS offer_key,
  CASE WHEN sb.offer_key IS NOT NULL THEN 'segment' ELSE 'overall' END AS basis,
  CASE WHEN sb.offer_key IS NOT NULL THEN sb.influence_rate ELSE ob.influence_rate END AS influence_rate,
  CASE WHEN sb.offer_key IS NOT NULL THEN sb.n_receipts ELSE ob.n_receipts END AS n_receipts
FROM cp LEFT JOIN sb ON cp.gender IS NOT DISTINCT FROM sb.gender
  AND cp.age_group IS NOT DISTINCT FROM sb.age_group
  AND cp.income_range IS NOT DISTINCT FROM sb.income_range
CROSS JOIN ob
"""

INFORMATIONAL_INFLUENCE_SQL = f"""
WITH f AS ({FUNNEL_CORE_SQL}),
p AS ({PURCHASES_SQL}),
b AS (SELECT f.receipt_id, sum(p.amount) AS amount FROM f JOIN p ON p.person = f.person
        AND p.time BETWEEN f.view_h AND f.end_h
      WHERE f.viewed AND f.offer_type = 'informational' GROUP BY f.receipt_id)
SELECT f.offer_key, count(*) AS n_receipts, count(*) FILTER (WHERE f.viewed) AS n_viewed,
  count(b.receipt_id) AS n_buying, CAST(coalesce(sum(b.amount), 0) AS DECIMAL(18,2)) AS amount
FROM f LEFT JOIN b USING (receipt_id)
WHERE f.offer_type = 'informational'
GROUP BY f.offer_key
"""

CHANNEL_RESPONSE_RATES_SQL = f"""
WITH f AS ({FUNNEL_CORE_SQL}),
c(channel) AS (VALUES ('web'), ('email'), ('mobile'), ('social')),
x AS (SELECT c.channel, f.viewed, f.completed, f.influenced FROM f JOIN c
      ON list_contains(f.channels, c.channel))
SELECT c.channel, count(x.channel) AS n_receipts,
  count(x.channel) FILTER (WHERE x.viewed) AS n_viewed,
  count(x.channel) FILTER (WHERE x.completed) AS n_completed,
  count(x.channel) FILTER (WHERE x.influenced) AS n_influenced,
  CASE WHEN count(x.channel) = 0 THEN NULL
       ELSE count(x.channel) FILTER (WHERE x.viewed) / count(x.channel) END AS view_rate
FROM c LEFT JOIN x USING (channel) GROUP BY c.channel
"""

OFFER_RESEND_OVERLAPS_SQL = f"""
SELECT offer_key, count(*) AS n_receipts, count(DISTINCT person) AS n_customers,
  count(*) FILTER (WHERE resent) AS n_resent,
  count(*) FILTER (WHERE resent AND start_h <= prev_end_h) AS n_overlapping
FROM ({WINDOWS_CORE_SQL}) GROUP BY offer_key
"""

UNINFLUENCED_REWARDS_SQL = f"""
SELECT offer_key, count(*) AS n_receipts, count(*) FILTER (WHERE completed) AS n_completed,
  count(*) FILTER (WHERE completed AND NOT influenced) AS n_uninfluenced,
  CAST(count(*) FILTER (WHERE completed AND NOT influenced) * max(reward) AS BIGINT) AS rewards_uninfluenced
FROM ({FUNNEL_CORE_SQL}) WHERE offer_type IN ('bogo', 'discount') GROUP BY offer_key
"""

CUSTOMER_RESPONSE_PROFILE_SQL = f"""
WITH f AS ({FUNNEL_CORE_SQL}),
p AS ({PURCHASES_SQL}),
s AS (SELECT person, count(*) AS n_purchases, sum(amount) AS total_spend FROM p GROUP BY person)
SELECT f.person, count(*) AS n_receipts, count(*) FILTER (WHERE viewed) AS n_viewed,
  count(*) FILTER (WHERE completed) AS n_completed, count(*) FILTER (WHERE influenced) AS n_influenced,
  CAST(coalesce(max(s.n_purchases), 0) AS BIGINT) AS n_purchases,
  CAST(coalesce(max(s.total_spend), 0) AS DECIMAL(18,2)) AS total_spend
FROM f LEFT JOIN s USING (person) GROUP BY f.person
"""
