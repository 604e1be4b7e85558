"""URL filtering by host rules and a character language model.

Rules decide the URLs they fit.  For the others, two smoothed Markov models of
variable order, one of accepted and one of rejected URLs, give the log-likelihood
ratio per character, compared with a threshold calibrated on URLs held back.
Everything runs as Spark expressions; the model is a fixed-size array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtrail.llm.expressions import let
from adtrail.session import table_path

ALLOW, BLOCK = "allow", "block"
#: Host and path prefix of each rule, and what it says.
RULES = {"net/": BLOCK, "example.net/en/": ALLOW, "example.com/de/": BLOCK, "org/fr/": ALLOW}

#: Characters that the models tell apart; digits count as 0, all others as the last.
SYMBOLS = "abcdefghijklmnopqrstuvwxyz0/.-_"
_WIDTH = len(SYMBOLS) + 1  # code 0 stands before the start
#: Characters of context at most.
ORDER = 2
#: Weight of the shorter context's estimate, in observations.
BACKOFF = 4.0
#: Bins of the calibration by score per character, and the score at the outermost ones.
BINS, SPAN = 200, 2.0

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """Host, A-Z lower-cased: after the first ``://`` up to ``/``, ``?``, ``#`` or the end; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """Path after the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits: its host or a subdomain of it, and a path that starts with the rule's."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, start = rule.partition("/")
        fits.append(
            F.when(((host == name) | host.endswith("." + name)) & path.startswith(slash + start), F.lit(rule))
        )
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _grams(text: Column) -> Column:
    """A number for each character together with its context of ORDER characters."""
    table = [0] * 128
    for code in range(128):
        char = "0" if chr(code).isdigit() else chr(code).lower()
        table[code] = SYMBOLS.find(char) + 1 or len(SYMBOLS)
    codes = F.array(*map(F.lit, table))
    chars = F.filter(F.split(text, ""), lambda c: c != "")
    coded = F.transform(chars, lambda c: F.get(codes, F.least(F.ascii(c), F.lit(127))))
    before = lambda codes, i, k: F.when(i >= k, F.get(codes, i - k)).otherwise(0) * _WIDTH**k
    return let(
        coded, lambda v: F.transform(v, lambda c, i: c + sum(before(v, i, k) for k in range(1, ORDER + 1)))
    )


def _model(grams: DataFrame) -> DataFrame:
    """One row with the log ratios (rejected against accepted) of all grams, comma-joined, from labelled ``grams``."""
    counts = grams.select("rejected", F.explode("grams").alias("gram")).groupBy("gram").agg(
        F.count_if("rejected").alias("bad"), F.count_if(~F.col("rejected")).alias("good")
    )
    cells = grams.sparkSession.range(_WIDTH ** (ORDER + 1)).select(F.col("id").cast("int").alias("gram"))
    cells = cells.join(counts, "gram", "left").fillna(0, ["bad", "good"])
    symbol = F.col("gram") % _WIDTH
    for kind in ("bad", "good"):
        estimate = F.lit(1 / _WIDTH)
        for order in range(ORDER + 1):
            # The last `order` characters of the context, and those with the next one.
            seen = F.sum(kind).over(Window.partitionBy(F.col("gram") % _WIDTH ** (order + 1)))
            context = F.sum(kind).over(
                Window.partitionBy(((F.col("gram") - symbol) / _WIDTH).cast("int") % _WIDTH**order)
            )
            cells = cells.withColumn(f"{kind}_{order}", (seen + BACKOFF * estimate) / (context + BACKOFF))
            estimate = F.col(f"{kind}_{order}")
    ratio = F.log(F.col(f"bad_{ORDER}") / F.col(f"good_{ORDER}"))
    return cells.agg(F.sort_array(F.collect_list(F.struct("gram", F.round(ratio, 3).alias("ratio")))).alias("cells")).select(
        F.array_join(F.transform("cells", lambda c: c["ratio"].cast("string")), ",")
    )


def _score(grams: Column, ratios: Column) -> Column:
    """Log-likelihood ratio per character; 0 for an empty text."""
    total = F.aggregate(grams, F.lit(0.0), lambda s, g: s + F.get(ratios, g))
    return F.when(F.size(grams) > 0, total / F.size(grams)).otherwise(0.0)


def _threshold(scored: DataFrame) -> DataFrame:
    """One row with the score above which rejecting makes the fewest errors, both classes weighing the same."""
    bin_ = F.greatest(F.lit(-BINS), F.least(F.lit(BINS), F.floor(F.col("score") / SPAN * BINS))).alias("bin")
    bins = scored.groupBy(bin_).agg(F.count_if("rejected").alias("bad"), F.count_if(~F.col("rejected")).alias("good"))
    below, all_ = Window.orderBy("bin"), Window.partitionBy()
    missed = F.sum("bad").over(below) / F.greatest(F.sum("bad").over(all_), F.lit(1))
    refused = 1 - F.sum("good").over(below) / F.greatest(F.sum("good").over(all_), F.lit(1))
    errors = bins.select("bin", (missed + refused).alias("errors"))
    return errors.agg(F.coalesce((F.min_by("bin", F.struct("errors", F.abs("bin"))) + 1) * SPAN / BINS, F.lit(0.0)).alias("at"))


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES, examples: DataFrame | None = None) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``score`` to rows with a ``url``.

    The models learn from ``examples``, rows of ``url`` and ``rejected``, or else from the URLs
    that rules decide, of which they mostly learn the hosts.  Four fifths fit them and
    one fifth, chosen by a hash of the URL, sets the threshold.  ``score`` is above 0
    where the URL looks more like rejected ones.  A null or malformed URL has empty
    host and path, fits no rule and is allowed.  Without labelled URLs all score 0 and pass.
    """
    parts = pages.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    ruled = parts.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
    says = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()], F.lit(None).cast("string"))
    grams = _grams(F.concat("host", "path"))
    if examples is None:
        known = ruled.where(F.col("rule").isNotNull()).select("host", "path", (says == BLOCK).alias("rejected"))
    else:
        url = F.col("url")
        known = examples.where("rejected IS NOT NULL").select(host_of(url).alias("host"), path_of(url).alias("path"), "rejected")
    labelled = known.select(
        grams.alias("grams"), "rejected", (F.pmod(F.xxhash64("host", "path"), F.lit(5)) == 0).alias("held")
    )
    # A constant in the plan: its size is that of the cells, whatever the input.
    ratios = F.split(F.lit(_model(labelled.where("NOT held")).first()[0]), ",").cast("array<double>")
    calibration = labelled.where("held").select("rejected", _score(F.col("grams"), ratios).alias("score"))
    at = _threshold(calibration).scalar()
    scored = ruled.withColumn("score", let(grams, lambda g: _score(g, ratios)))
    looks_bad = (F.col("score") > at) & (F.concat("host", "path") != "")
    return scored.withColumn("verdict", F.coalesce(says, F.when(looks_bad, BLOCK).otherwise(ALLOW)))


def filter_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's URL."""
    pages = spark.read.parquet(table_path(data_dir, "pages")).select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "score")
