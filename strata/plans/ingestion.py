"""From ingestion requests to API calls, and from API responses to payloads worth landing."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.dates import micros, millis_between, month_of, to_utc_date
from strata.functions.text import trim_to_null, is_full_match
from strata.operators.joins import lookup_join
from strata.operators.ranking import get_earliest_per_key
from strata.operators.running import compute_exact_percentiles
from strata.operators.spans import get_first_event_per_span, add_span_start
from strata.sources.raw_zone import object_key
from strata.sources.schemas import DOMAINS

DEDUP_WINDOW = timedelta(days=30)
RETRY_DELAY = timedelta(seconds=30)
MAX_BIN_AGE = timedelta(seconds=20)
# Responses that agree in these columns carry the same payload.
PAYLOAD_KEY = ("source_domain", "snapshot_date", "payload_sha256")


def build_api_calls(requests: DataFrame) -> DataFrame:
    """One API call per request and listed domain, with its request path and raw-zone key.

    Blank parameters default to the request's day, all domains and no cart limit. Names and dates are
    passed on unchecked; an unknown domain is fetched from the carts endpoint.
    """
    limit = F.trim("cart_limit")
    pieces = requests.select(
        "request_id",
        "requested_at",
        F.coalesce(
            trim_to_null("snapshot_date"), to_utc_date("requested_at").cast("string")
        ).alias("snapshot_date"),
        F.when(is_full_match(limit, "[0-9]{1,18}"), limit.try_cast("bigint"))
        .otherwise(0)
        .alias("cart_limit"),
        F.posexplode(
            F.split(F.coalesce(trim_to_null("domains"), F.lit(",".join(DOMAINS))), ",")
        ).alias("at", "piece"),
    ).withColumn("source_domain", F.regexp_extract("piece", r"\S+", 0))
    domain = F.col("source_domain")
    newest_carts = F.format_string("/carts?limit=%s&sort=desc", "cart_limit")
    path = (
        F.when(domain.isin("products", "users"), F.concat(F.lit("/"), domain))
        .when((domain == "carts") & (F.col("cart_limit") > 0), newest_carts)
        .otherwise("/carts")
    )
    return pieces.where(domain != "").select(
        "request_id",
        (F.col("at") + 1).alias("piece_no"),
        "source_domain",
        "snapshot_date",
        "cart_limit",
        path.alias("request_path"),
        object_key(domain, F.col("snapshot_date"), F.col("requested_at")).alias(
            "object_key"
        ),
    )


def validate_responses(responses: DataFrame) -> DataFrame:
    """Each response once, with the `refusal` that its status, type or size earns, or else its payload's hash.

    Bodies are reduced to their size and hash at the scan, so none is shuffled.
    """
    checked = responses.withColumns(
        {
            "n_bytes": F.zeroifnull(F.octet_length("body")).cast("bigint"),
            "refusal": _get_rejection_reason(),
        }
    ).withColumn(
        "payload_sha256", F.when(F.col("refusal").isNull(), F.sha2("body", 256))
    )
    return get_earliest_per_key(checked.drop("body"), ["response_id"], ["received_at"])


def get_rejected_responses(responses: DataFrame) -> DataFrame:
    """Each response that fails the checks once, whole, with the reason as its `outcome`."""
    refused = responses.withColumn("outcome", _get_rejection_reason()).where(
        F.col("outcome").isNotNull()
    )
    return get_earliest_per_key(refused, ["response_id"], ["received_at"])


def deduplicate_payloads(
    checked: DataFrame, landed_before: DataFrame | None = None
) -> DataFrame:
    """The `checked_responses` to land: accepted, and with no equal payload landed in the 30 days before.

    Duplicates do not extend the 30 days. A response in `landed_before` suppresses itself as well.
    """
    accepted = checked.where(F.col("refusal").isNull())
    if landed_before is not None:
        # Landings of one payload are 30 days apart, so each list is short however often the payload came.
        landings = landed_before.groupBy(*PAYLOAD_KEY).agg(
            F.collect_list(F.unix_micros("received_at")).alias("_landings")
        )
        is_remembered = F.exists(
            "_landings",
            lambda at: (F.unix_micros("received_at") - at).between(
                0, micros(DEDUP_WINDOW) - 1
            ),
        )
        accepted = (
            lookup_join(accepted, landings, PAYLOAD_KEY)
            .where(~is_remembered.eqNullSafe(True))
            .drop("_landings")
        )
    firsts = get_first_event_per_span(
        accepted, PAYLOAD_KEY, "received_at", "response_id", DEDUP_WINDOW
    )
    key = object_key(
        F.col("source_domain"), F.col("snapshot_date"), F.col("requested_at")
    )
    return (
        checked.join(firsts, "response_id", "left_semi")
        .drop("refusal")
        .withColumn("object_key", key)
    )


def classify_responses(checked: DataFrame, landed: DataFrame) -> DataFrame:
    """What became of each of the `checked_responses`, given those that were landed."""
    outcome = F.coalesce(
        "refusal", F.when(F.col("object_key").isNull(), "duplicate").otherwise("landed")
    )
    return checked.join(
        landed.select("response_id", "object_key"), "response_id", "left"
    ).select("response_id", outcome.alias("outcome"), "payload_sha256", "object_key")


def summarize_call_outcomes(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Each call's attempts and final outcome, calls never answered and answers never asked for included."""
    call = ["request_id", "source_domain"]
    requested = (
        build_api_calls(requests)
        .select(*call, F.lit(True).alias("_requested"))
        .distinct()
    )
    attempts = responses.select(
        *call, "response_id", "requested_at", "received_at", "status_code"
    ).distinct()
    answered = attempts.groupBy(*call).agg(
        F.count("*").alias("n_attempts"),
        F.count_if(F.col("status_code").between(500, 599)).alias("n_retryable"),
        F.max(
            F.struct("received_at", "response_id", "requested_at", "status_code")
        ).alias("last"),
    )
    status = F.col("last.status_code")
    route = (
        F.when(F.col("last").isNull(), "unanswered")
        .when(status == 200, "ok")
        .when(status.between(500, 599), "retry")
        .otherwise("failure")
    )
    return requested.join(answered, call, "full").select(
        *call,
        F.col("_requested").isNotNull().alias("was_requested"),
        F.zeroifnull("n_attempts").alias("n_attempts"),
        F.zeroifnull("n_retryable").alias("n_retryable"),
        status.alias("final_status"),
        route.alias("final_route"),
        millis_between("last.requested_at", "last.received_at").alias("elapsed_ms"),
    )


def compute_latency_percentiles(responses: DataFrame) -> DataFrame:
    """Per month and domain, the exact median and tail of the milliseconds from request to successful response."""
    successes = responses.where(F.col("status_code") == 200).select(
        "response_id",
        month_of(to_utc_date("received_at")).alias("received_month"),
        "source_domain",
        millis_between("requested_at", "received_at").alias("latency"),
    )
    percents = {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99, "max_ms": 100}
    found = compute_exact_percentiles(
        successes.distinct(), ["received_month", "source_domain"], "latency", percents
    )
    return found.withColumnRenamed("n_values", "n_responses")


def build_notification_bins(
    landed: DataFrame, requests: DataFrame, max_age: timedelta = MAX_BIN_AGE
) -> DataFrame:
    """Landed responses in bins that close `max_age` after their first member, so one notice covers a burst."""
    binned = add_span_start(landed, "received_at", max_age, "opened_at")
    return (
        lookup_join(binned, requests.select("request_id", "notify_run"), ["request_id"])
        .groupBy("opened_at")
        .agg(
            F.count("*").alias("n_files"),
            F.count_distinct("source_domain").alias("n_domains"),
            F.sum("n_bytes").alias("n_bytes"),
            F.count_if("notify_run").alias("n_notifying"),
        )
    )


def _get_rejection_reason() -> Column:
    status = F.col("status_code")
    media_type = F.lower(F.trim(F.substring_index("content_type", ";", 1)))
    return (
        F.when(status.between(500, 599), "retry")
        .when(~status.eqNullSafe(200), "failed")
        .when(~media_type.eqNullSafe("application/json"), "not_json")
        .when(F.zeroifnull(F.octet_length("body")) <= 2, "empty")
    )
