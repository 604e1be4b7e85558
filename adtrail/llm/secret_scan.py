"""Secret scanning with linking of credential parts.

Strong patterns report secrets on their own.  Weak parts - login names, short
secrets, endpoints - are common in harmless text, so they are reported only where
parts that complement each other lie close together.  Everything runs as Spark
expressions on one row at a time: no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.llm.expressions import let, running
from adtrail.session import table_path

#: Characters between two parts of one credential at most.
SCOPE_CHARS = 200

_GIVEN = r"""["']?\x20*[:=]\x20*["']?"""
#: A key word, a sign of assignment and the value, of which at least MIN_VALUE characters make a secret.
ASSIGN = rf"((?i)password|passwd|secret|token|api_?key){_GIVEN}([A-Za-z0-9+/_.=-]+)"
MIN_VALUE = 8
#: Long enough runs: 16 characters with the prefix, and 32.
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
LOGIN = rf"(?i)\b(?:user(?:name)?|login|client_?id|account){_GIVEN}[A-Za-z0-9@._-]+"
ENDPOINT = r"(?i)\b[a-z][a-z0-9+.-]{1,20}://[^\s\"'<>]+"

#: Kinds of strong secrets and of weak parts, in their order of report.
STRONG = ("assign", "access", "hex")
WEAK = ("login", "short", "endpoint")


_NO_SPANS = "cast(array() as array<struct<start:int,rank:int,stop:int,kind:string>>)"

_OfMatch = Callable[[Column], Column]


def _always(value: str | int) -> _OfMatch:
    return lambda match: F.lit(value)


def _spans(text: Column, pattern: str, kind: _OfMatch, rank: _OfMatch) -> Column:
    """Every match as struct(start, rank, stop, kind), in code points.

    Split and match use the same non-overlapping matches, so a match starts
    after all earlier matches and the text between them.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found")
    between = F.split(text, pattern, -1).alias("between")

    def place(v: Column) -> Column:
        lengths = F.transform(v["found"], lambda m, i: F.length(F.get(v["between"], i)) + F.length(m))
        return F.zip_with(
            running(lengths, lambda a, b: a + b),
            v["found"],
            lambda stop, m: F.struct(
                (stop - F.length(m)).alias("start"), rank(m).alias("rank"), stop.alias("stop"), kind(m).alias("kind")
            ),
        )

    return F.when(text.rlike(pattern), let(F.struct(found, between), place)).otherwise(F.expr(_NO_SPANS))


def _near(parts: Column, others: Column) -> Column:
    """Those of ``parts`` that have one of ``others`` within their scope.

    In order of their starts, it is enough to look at how far the others before a part reach
    and where the next one behind it starts.
    """
    tagged = lambda spans, own: F.transform(
        spans, lambda s: F.struct(s["start"].alias("start"), F.lit(own).alias("own"), s.alias("span"))
    )

    def linked(places: Column) -> Column:
        of_others = lambda field: F.transform(places, lambda p: F.when(~p["own"], p["span"][field]))
        reach = running(of_others("stop"), F.greatest)
        following = F.reverse(running(F.reverse(of_others("start")), F.least))
        close = F.arrays_zip(places.alias("place"), reach.alias("reach"), following.alias("following"))
        return F.filter(
            close,
            lambda c: c["place"]["own"]
            & (
                F.coalesce(c["place"]["start"] - c["reach"] <= SCOPE_CHARS, F.lit(False))
                | F.coalesce(c["following"] - c["place"]["span"]["stop"] <= SCOPE_CHARS, F.lit(False))
            ),
        )

    places = let(F.array_sort(F.concat(tagged(parts, True), tagged(others, False))), linked)
    near = F.transform(places, lambda c: c["place"]["span"])
    return F.when((F.size(parts) > 0) & (F.size(others) > 0), near).otherwise(F.expr(_NO_SPANS))


def with_secrets(documents: DataFrame) -> DataFrame:
    """Add ``base`` and ``secrets``, arrays of struct(start, rank, stop, kind) ordered by place.

    ``base`` holds the strong secrets of ``text``; ``secrets`` also the weak parts
    that are linked: a login name or endpoint near a secret, and a short secret near
    either.  A null text counts as empty.  Other columns stay as they are.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    long_enough = lambda m: F.length(F.regexp_extract(m, ASSIGN, 2)) >= MIN_VALUE
    assigned = _spans(
        text,
        ASSIGN,
        lambda m: F.when(long_enough(m), "assign").otherwise("short"),
        lambda m: F.when(long_enough(m), 0).otherwise(4),
    )
    found = documents.withColumn("_assigned", assigned).withColumn(
        "base",
        F.array_sort(
            F.concat(
                F.filter("_assigned", lambda s: s["kind"] == "assign"),
                _spans(text, ACCESS, _always("access"), _always(1)),
                _spans(text, HEX, _always("hex"), _always(2)),
            )
        ),
    )
    short = F.filter("_assigned", lambda s: s["kind"] == "short")
    # Weak parts matter only beside a secret, so most texts are not searched for them.
    some = (F.size("_assigned") > 0) | (F.size("base") > 0)
    parts = found.withColumns(
        {
            "_login": F.when(some, _spans(text, LOGIN, _always("login"), _always(3))).otherwise(F.expr(_NO_SPANS)),
            "_endpoint": F.when(some, _spans(text, ENDPOINT, _always("endpoint"), _always(5))).otherwise(F.expr(_NO_SPANS)),
        }
    )
    secret, named = F.concat("base", short), F.concat("_login", "_endpoint")
    linked = F.concat(_near(named, secret), _near(short, named))
    return parts.withColumn("secrets", F.array_sort(F.concat("base", linked))).drop("_assigned", "_login", "_endpoint")


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def redacted(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """The text with each covered stretch replaced by a mask; overlapping spans share one."""
    kept = F.aggregate(
        spans,
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda s, p: F.struct(
            F.greatest(s["at"], p["stop"]).alias("at"),
            F.when(p["start"] < s["at"], s["out"])
            .otherwise(F.concat(s["out"], F.substring(text, s["at"] + 1, p["start"] - s["at"]), F.lit(mask)))
            .alias("out"),
        ),
        lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text) - s["at"])),
    )
    return F.when(F.size(spans) > 0, kept).otherwise(text)


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts and digest of the strong ones, and all reported spans."""
    documents = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    found = with_secrets(documents)
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(kind) for kind in STRONG],
        F.sha2(as_text(F.col("base")), 256).alias("base_sha256"),
        as_text(F.col("secrets")).alias("spans"),
    )
