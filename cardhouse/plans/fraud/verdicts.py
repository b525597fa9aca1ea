"""Evaluate all three fraud rules in one pass, with a single shuffle of the transactions by client."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardhouse.functions.comparisons import first_matching_label
from cardhouse.functions.operations import is_reject
from cardhouse.functions.times import epoch_micros, to_micros, time_bucket_index
from cardhouse.operators.joins import probe_bitmap_filter, build_bitmap_filter
from cardhouse.operators.skew import SaltingStrategy
from cardhouse.operators.timeline import MICROS
from cardhouse.plans.fraud import holders
from cardhouse.plans.fraud.cities import with_multi_city_flag
from cardhouse.plans.fraud.documents import document_fault
from cardhouse.plans.fraud.probing import is_attempt, is_probe, with_previous_attempts
from cardhouse.plans.fraud.rules import DEFAULT_RULES, FraudRules
from cardhouse.runtime.scratch import materialize
from cardhouse.runtime.sizes import is_broadcastable
from cardhouse.sources.dataset import TableSource

# Transaction columns the rules need once the city has been looked up from the terminal.
RULE_INPUT_COLUMNS = (
    "trans_id",
    "trans_date",
    "card_num",
    "oper_type",
    "amt",
    "oper_result",
)
RULE_FLAG_COLUMNS = ("by_documents", "by_cities", "by_probe")
# Size of the prefilter's time buckets, in rule windows. Larger buckets overlap less but filter out fewer rows.
WINDOWS_PER_BLOCK = 6


def build_rule_inputs(
    transactions: DataFrame,
    tables: TableSource,
    rules: FraudRules = DEFAULT_RULES,
    kept: Sequence[str] = (),
    spread: SaltingStrategy | None = None,
) -> DataFrame:
    """Enrich transactions with `client`, `city` and `document_fault` for rule evaluation.

    `kept` lists extra transaction or cardholder columns to retain. Rows with a null card number
    or timestamp are dropped because no rule uses them.
    """
    valid_transactions = transactions.where(
        "card_num IS NOT NULL AND trans_date IS NOT NULL"
    )
    enriched = holders.with_cards_and_city(
        valid_transactions, holders.card_documents(tables), tables, spread=spread
    )
    return enriched.select(
        *RULE_INPUT_COLUMNS,
        "client",
        "city",
        document_fault(rules).alias("document_fault"),
        *kept
    )


def party() -> Column:
    """Return the key that groups related transactions: the client, or the card number if the client is null."""
    return F.coalesce("client", "card_num")


def prefilter_candidates(
    rule_inputs: DataFrame, rules: FraudRules = DEFAULT_RULES
) -> DataFrame:
    """Drop most rows of the materialized `rule_inputs` that cannot affect `caught`, shuffling only hashes.

    Rows are grouped by `party()` into time buckets that overlap by `rules.reach`, so every rule window
    fits within one bucket. Buckets with multiple cities or enough rejects are kept in full. In any
    other bucket, only the document rule can match.
    """
    if is_broadcastable(rule_inputs):
        return rule_inputs
    event_micros = epoch_micros("trans_date")
    bucket_size = WINDOWS_PER_BLOCK * rules.reach
    current_bucket, lookback_bucket = (
        F.xxhash64(party(), time_bucket_index(event_micros - offset, bucket_size))
        for offset in (0, to_micros(rules.reach))
    )
    bucketed = rule_inputs.withColumn(
        "_block", F.explode(F.array_distinct(F.array(current_bucket, lookback_bucket)))
    )
    city_hash = F.when(F.isnotnull("city"), F.xxhash64("city"))
    is_candidate = (F.min(city_hash) != F.max(city_hash)) | (
        F.count_if(is_reject()) >= rules.probe_rejects
    )
    candidate_buckets = (
        bucketed.groupBy("_block")
        .agg(is_candidate.alias("_is_suspect"))
        .where("_is_suspect")
    )
    bitmap = materialize(build_bitmap_filter(candidate_buckets, F.col("_block")))
    flagged = probe_bitmap_filter(
        probe_bitmap_filter(rule_inputs, bitmap, current_bucket, "_own"),
        bitmap,
        lookback_bucket,
        "_earlier",
    )
    return materialize(
        flagged.where("_own OR _earlier OR document_fault IS NOT NULL").select(
            *rule_inputs.columns
        )
    )


def caught(
    rule_inputs: DataFrame, rules: FraudRules = DEFAULT_RULES, apart: Sequence[str] = ()
) -> DataFrame:
    """Return rows matching any rule, with `RULE_FLAG_COLUMNS` and the first matching rule's `event_type`.

    `apart` lists additional partition columns. Each partition is evaluated independently.
    """
    events = rule_inputs.withColumns(
        {
            "_party": party(),
            "_is_attempt": is_attempt(),
            "city": F.when(F.isnotnull("client"), F.col("city")),
        }
    )
    timeline = holders.build_timeline(events, *apart, "_party", reach=rules.reach)
    previous_attempts = timeline.where(is_attempt()).preceding_rows(
        rules.probe_rejects, per=["card_num"]
    )
    rows = timeline.with_context(timeline.nearby_values("city"), previous_attempts)
    # The probing rule needs a second sort, by card. Reduce its input by filtering out the many rows with
    # no recent reject, which can neither belong to a probing sequence nor interrupt one.
    micros_since_reject = F.col(MICROS) - F.max("_rejected_at").over(timeline.up_to())
    candidates = (
        with_multi_city_flag(
            timeline,
            rows.withColumn("_rejected_at", F.when(is_reject(), F.col(MICROS))),
            rules,
        )
        .withColumn(
            "_follows_reject", micros_since_reject <= to_micros(rules.probe_window)
        )
        .withColumn("by_cities", F.expr("by_cities AND client IS NOT NULL"))
        .withColumn("by_documents", F.isnotnull("document_fault"))
        .where("by_documents OR by_cities OR _follows_reject")
    )
    candidates = with_previous_attempts(
        candidates,
        timeline.in_order(per=["card_num", "_is_attempt"]),
        rules.probe_rejects,
    )
    is_probe_hit = is_probe(rules.probe_rejects, rules.probe_window) & F.col(
        "_is_attempt"
    )
    evaluated = candidates.withColumn(
        "by_probe", F.coalesce(is_probe_hit, F.lit(False))
    )
    return label_rule_hits(
        timeline.without_context(evaluated).select(
            *rule_inputs.columns, *RULE_FLAG_COLUMNS
        ),
        rules,
    )


def label_rule_hits(evaluated: DataFrame, rules: FraudRules) -> DataFrame:
    """Keep rows that match any rule and set `event_type` to the first matching rule's label."""
    labels = rules.labels
    fallback_label = first_matching_label(
        {
            labels.several_cities: F.col("by_cities"),
            labels.amount_probing: F.col("by_probe"),
        }
    )
    return evaluated.withColumn(
        "event_type", F.coalesce("document_fault", fallback_label)
    ).where("event_type IS NOT NULL")
