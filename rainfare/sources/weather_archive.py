"""Fetching daily weather from the weather archive and landing every reply as a payload row.

Requests are date chunks (see ``plans.weather.backfill_chunks``). An *archive*
is what answers them: the public one over HTTP (``http_archive``) or a table of
days (``table_archive``), for an archive that is mirrored or has no network.

With landed replies at hand (``fetch_payloads``), a chunk
whose every day is already covered by a usable landed reply is answered from
those replies, built as a reply body by Spark; the remaining chunks go to
the archive through a *transport* on the executors (``mapInPandas``), with
the request table's partition count capping concurrent calls. Without a
transport (offline), they are landed as unanswered (status and body NULL),
exactly as a timed-out call is, so validation queues them for a retry.
"""

from __future__ import annotations

import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainfare import schemas
from rainfare.operators import weather
from rainfare.session import ship_package

# The public historical weather archive queried for daily values.
ARCHIVE_URL = "https://archive-api.open-meteo.com/v1/archive"
REQUEST_TIMEOUT_SECONDS = 30.0

Transport = Callable[[dict], tuple]

#: Answers requests (see ``chunk_requests``) with one payload row each.
Archive = Callable[[DataFrame], DataFrame]


class ArchiveError(RuntimeError):
    """The archive left a request unanswered, or answered with an error or an unusable reply."""


FETCHED_SCHEMA = (
    "request_id bigint, chunk_no bigint, payload_id bigint, latitude double, longitude double, "
    "start_date string, end_date string, daily_fields string, timezone string, fetched_at timestamp, "
    "status_code int, body string, answered_by string"
)


def http_transport(url: str = ARCHIVE_URL, timeout: float = REQUEST_TIMEOUT_SECONDS) -> Transport:
    """A transport calling the archive over HTTP: params -> (status code, body) or (None, None)."""

    def call(params: dict) -> tuple:
        query = urllib.parse.urlencode(params)
        try:
            with urllib.request.urlopen(f"{url}?{query}", timeout=timeout) as reply:
                return reply.status, reply.read().decode("utf-8")
        except urllib.error.HTTPError as error:
            return error.code, error.read().decode("utf-8", errors="replace")
        except (urllib.error.URLError, TimeoutError, OSError):
            return None, None

    return call


def chunk_requests(
    chunks: DataFrame,
    latitude: float = schemas.DEFAULT_LATITUDE,
    longitude: float = schemas.DEFAULT_LONGITUDE,
    timezone: str = schemas.DEFAULT_TIMEZONE,
) -> DataFrame:
    """Date chunks -> archive requests for one location."""
    return chunks.select(
        "request_id",
        "chunk_no",
        F.lit(latitude).alias("latitude"),
        F.lit(longitude).alias("longitude"),
        F.date_format("chunk_start", "yyyy-MM-dd").alias("start_date"),
        F.date_format("chunk_end", "yyyy-MM-dd").alias("end_date"),
        F.lit(",".join(schemas.DAILY_FIELDS)).alias("daily_fields"),
        F.lit(timezone).alias("timezone"),
    )


def _field(name: str):
    return lambda r: r[name].cast("double")


def _reply_body(rows: str, metric_columns: dict[str, str]) -> Column:
    """A reply's JSON body from an array of days; no array gives a reply without days."""
    days = F.coalesce(F.col(rows), F.array())
    daily = F.struct(
        F.transform(days, lambda r: F.date_format(r["date"], "yyyy-MM-dd")).alias("time"),
        *[F.transform(days, _field(column)).alias(metric) for metric, column in metric_columns.items()],
    )
    return F.to_json(F.struct(daily.alias("daily")))


PLACE = ["latitude", "longitude", "timezone"]


def _same_day_and_place(days: DataFrame) -> DataFrame:
    """Add what two days must agree in to have the same weather.

    The archive's grid is far coarser than a hundredth of a degree, and a time
    zone has several names, so days are compared by the moment they begin.
    """
    begins = F.when(F.col("timezone") != "auto", F.to_utc_timestamp(F.col("date").cast("timestamp"), F.col("timezone")))
    return days.select(
        "*", F.round("latitude", 2).alias("_lat"), F.round("longitude", 2).alias("_lon"), begins.alias("_begins")
    ).drop(*PLACE)


def replies_from_landed(requests: DataFrame, newest: DataFrame) -> DataFrame:
    """Reply bodies for requests whose every day has a newest usable landed value.

    ``newest`` holds one row per date with the place it was fetched for; values
    of another place or time zone answer nothing. A reply keeps the fetch time
    of its oldest value, so it never passes for newer than what it repeats.
    """
    days = requests.select(
        "request_id",
        "chunk_no",
        *PLACE,
        F.explode(F.sequence(F.to_date("start_date"), F.to_date("end_date"))).alias("date"),
    )
    have = _same_day_and_place(days).join(_same_day_and_place(newest), ["date", "_lat", "_lon", "_begins"], "left")
    metric_cols = {m: schemas.METRIC_COLUMNS.get(m, m) for m in schemas.DAILY_FIELDS}
    grouped = have.groupBy("request_id", "chunk_no").agg(
        F.count(F.lit(1)).alias("_days"),
        F.count("payload_id").alias("_covered"),
        F.min("fetched_at").alias("fetched_at"),
        F.sort_array(F.collect_list(F.struct("date", *[F.col(c) for c in metric_cols.values()]))).alias("_rows"),
    )
    complete = grouped.where(F.col("_days") == F.col("_covered"))
    answered = complete.select("request_id", "chunk_no", "fetched_at", _reply_body("_rows", metric_cols).alias("body"))
    return requests.join(answered, ["request_id", "chunk_no"]).select(
        "request_id", "chunk_no", "latitude", "longitude", "start_date", "end_date", "daily_fields", "timezone",
        F.col("fetched_at").cast("timestamp").alias("fetched_at"),
        F.lit(200).cast("int").alias("status_code"),
        "body",
        F.lit("landed").alias("answered_by"),
    )


def _call_archive(transport: Transport | None) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            statuses, bodies, times = [], [], []
            for req in pdf.itertuples(index=False):
                params = {
                    "latitude": req.latitude,
                    "longitude": req.longitude,
                    "start_date": req.start_date,
                    "end_date": req.end_date,
                    "daily": req.daily_fields,
                    "timezone": req.timezone,
                }
                status, body = transport(params) if transport is not None else (None, None)
                statuses.append(status)
                bodies.append(body)
                times.append(pd.Timestamp.now(tz="UTC"))
            out = pdf.assign(
                fetched_at=times,
                status_code=pd.array(statuses, dtype="Int32"),
                body=bodies,
                answered_by="archive" if transport is not None else "unanswered",
            )
            yield out
    return fetch


def fetch_payloads(
    requests: DataFrame,
    landed: DataFrame | None = None,
    codes: DataFrame | None = None,
    transport: Transport | None = None,
    max_concurrent_calls: int = 4,
) -> DataFrame:
    """One payload row per request, answered by the archive through ``transport``.

    With ``landed``, requests that earlier replies for the same place cover are
    answered from those instead; corrections made since then are not seen.
    """
    ship_package(requests.sparkSession)
    parts = []
    remaining = requests
    if landed is not None:
        payloads = weather.distinct_payloads(landed)
        newest = weather.newest_per_date(weather.flatten_daily(weather.classify_payloads(landed), codes))
        served = replies_from_landed(requests, newest.join(payloads.select("payload_id", *PLACE), "payload_id"))
        parts.append(served)
        remaining = requests.join(served.select("request_id", "chunk_no"), ["request_id", "chunk_no"], "left_anti")
    schema = FETCHED_SCHEMA.replace("payload_id bigint, ", "")
    called = remaining.repartition(max_concurrent_calls).mapInPandas(_call_archive(transport), schema)
    parts.append(called)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return _numbered(out)


def _numbered(fetched: DataFrame) -> DataFrame:
    payload_id = F.xxhash64("request_id", "chunk_no", "fetched_at")
    return fetched.withColumn("payload_id", payload_id).select(*[f.split()[0] for f in FETCHED_SCHEMA.split(", ")])


def http_archive(transport: Transport | None = None) -> Archive:
    """The public archive, asked from the executors over HTTP or another ``transport``."""
    return lambda requests: fetch_payloads(requests, transport=transport or http_transport())


def table_archive(days: DataFrame) -> Archive:
    """An archive kept as a table of ``date`` and the daily metrics under their archive names.

    It answers a date range with each day of the range that it holds.
    """

    def ask(requests: DataFrame) -> DataFrame:
        asked = requests.select(
            "request_id", "chunk_no", F.explode(F.sequence(F.to_date("start_date"), F.to_date("end_date"))).alias("date")
        )
        held = asked.distinct().join(days, "date").groupBy("request_id", "chunk_no").agg(
            F.sort_array(F.collect_list(F.struct("date", *schemas.DAILY_FIELDS))).alias("_days")
        )
        answered = requests.join(held, ["request_id", "chunk_no"], "left").withColumns(
            {
                "fetched_at": F.current_timestamp(),
                "status_code": F.lit(200),
                "body": _reply_body("_days", {m: m for m in schemas.DAILY_FIELDS}),
                "answered_by": F.lit("table"),
            }
        )
        return _numbered(answered)

    return ask


def land_payloads(fetched: DataFrame, landing_path: str) -> DataFrame:
    """Persist fetched payloads before anything validates them, and return what was landed."""
    fetched.write.mode("append").parquet(landing_path)
    return fetched.sparkSession.read.parquet(landing_path)

