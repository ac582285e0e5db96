"""Customer history on two time axes: what was valid when, and from when to when the bank knew it so.

An event's interval ends at the customer's next event, but only once that event has landed. Events
that landed late shorten intervals that had been longer before. How an interval of an event changes
is settled by the events up to the next one that nothing overtook on its way: whatever comes after
that one landed later, and can't change it any more. So an event is paired with the few events of
this stretch only, and not with all later ones of its customer.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankpulse.operators.ordered import min_of_later
from bankpulse.plans.changes import ORDER, bucketed_events
from bankpulse.schema import ATTRIBUTE_COLUMNS


def history_as_known(updates: DataFrame) -> DataFrame:
    """One row for each event and longest stretch of known time in which its interval stays the same and isn't empty.

    Columns: CustomerId, update_id, op, valid_from, valid_to, known_from, known_to (NULL: no end) and the
    12 attributes of the event. A repeated update_id counts once.
    """
    events = bucketed_events(updates, ["CustomerId", "update_id", "op", "changed_at", "landed_at", *ATTRIBUTE_COLUMNS])
    scanned = min_of_later(events, "CustomerId", ORDER, "landed_at", "_later_landed")
    overtaken = F.coalesce(F.col("_later_landed") <= F.col("landed_at"), F.lit(False))
    marked = scanned.withColumn("_settled", F.when(~overtaken, F.struct(*ORDER)))
    settled = min_of_later(marked, "CustomerId", ORDER, "_settled", "_next_settled")
    own = settled.select("update_id", "landed_at", F.struct(*ORDER).alias("_order"), F.struct("CustomerId", "op", "changed_at", *ATTRIBUTE_COLUMNS).alias("_event"), F.col("_next_settled.update_id").alias("_until"))
    # Each event belongs to the stretch that ends with the first settled event from it on.
    later = settled.select(F.coalesce("_settled", "_next_settled")["update_id"].alias("_stretch"), F.struct(*ORDER).alias("_later"), F.col("landed_at").alias("_later_landed"))
    pairs = own.join(later, (F.col("_until") == F.col("_stretch")) & (F.col("_later") > F.col("_order")))
    changes = pairs.select("update_id", "_event", F.greatest("landed_at", "_later_landed").alias("known_from"), F.col("_later.changed_at").alias("_to"))
    landed = own.select("update_id", "_event", F.col("landed_at").alias("known_from"), F.lit(None).cast("timestamp").alias("_to"))
    steps = changes.unionByName(landed).groupBy("update_id", "known_from").agg(F.min("_to").alias("_to"), F.any_value("_event").alias("_event"))
    by_time = Window.partitionBy("update_id").orderBy("known_from")
    ends = steps.withColumn("valid_to", F.min("_to").over(by_time))
    ends = ends.withColumn("_same", (F.row_number().over(by_time) > 1) & F.lag("valid_to").over(by_time).eqNullSafe(F.col("valid_to")))
    stretches = ends.filter("NOT _same").withColumn("known_to", F.lead("known_from").over(by_time))
    return stretches.filter("valid_to IS NULL OR valid_to > _event.changed_at").select(
        "_event.CustomerId", "update_id", "_event.op", F.col("_event.changed_at").alias("valid_from"), "valid_to", "known_from", "known_to",
        *[f"_event.{c}" for c in ATTRIBUTE_COLUMNS],
    )


CUSTOMER_HISTORY_AS_KNOWN_SQL = f"""WITH u AS (SELECT DISTINCT * FROM customer_updates),
p AS (SELECT e.update_id, greatest(e.landed_at, f.landed_at) AS k, CASE WHEN f.update_id <> e.update_id THEN f.changed_at END AS t
      FROM u AS e JOIN u AS f ON f.CustomerId = e.CustomerId
      AND (f.changed_at > e.changed_at OR (f.changed_at = e.changed_at AND f.update_id >= e.update_id))),
m AS (SELECT update_id, k, min(min(t)) OVER (PARTITION BY update_id ORDER BY k) AS t FROM p GROUP BY update_id, k),
c AS (SELECT * FROM m WINDOW w AS (PARTITION BY update_id ORDER BY k) QUALIFY lag(k) OVER w IS NULL OR lag(t) OVER w IS DISTINCT FROM t),
s AS (SELECT *, lead(k) OVER (PARTITION BY update_id ORDER BY k) AS known_to FROM c)
SELECT u.CustomerId, u.update_id, u.op, u.changed_at AS valid_from, s.t AS valid_to, s.k AS known_from, s.known_to, {", ".join(f"u.{c}" for c in ATTRIBUTE_COLUMNS)}
FROM s JOIN u ON s.update_id = u.update_id WHERE s.t IS NULL OR s.t > u.changed_at"""
