"""Identify the language of web pages by fusing several kinds of evidence."""

from __future__ import annotations

import html
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.words import LOWER, NOT_ALPHANUMERIC, stretch
from tarmac.workspace import cut_lineage

# Labelled texts that the letter statistics are fitted on, per language, and the
# characters that one may add.
SAMPLE_TEXTS = 500
SAMPLE_CHARS = 20_000
CODES = 1 << 16
# Neighbouring letters depend on each other, so text counts for less than the
# product of their likelihoods; the limit keeps one source from deciding all.
TEXT_WEIGHT = 0.2
MAX_TEXT_EVIDENCE = 12.0
# Host and declaration together stay below that, so that a long text in a
# language that is rare on its host is still recognised.
MAX_OTHER_EVIDENCE = 10.0
# Pages that the wider prior is worth against a host's own, and a suffix's.
HOST_PRIOR_PAGES = 5.0
SUFFIX_PRIOR_PAGES = 50.0
DECLARED_PRIOR_PAGES = 1.0

_HIDDEN = re.compile(r"<(script|style|nav|header|footer|aside|template|noscript)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)|<[^>]*(?:>|\Z)", re.DOTALL | re.IGNORECASE)
DECLARED = r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]{2,3})\b"
HOST = r"(?i)^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/@?#]*@)?([^/:?#]+)"


def page_text(page: str) -> str:
    """Text of a page without mark-up, scripts and navigation."""
    return html.unescape(_HIDDEN.sub(" ", page))


def _trigrams(text: str) -> np.ndarray:
    """Codes of all three neighbouring bytes, lower case, other signs as spaces."""
    data = np.frombuffer(f" {text} ".encode(), np.uint8)
    data = np.where(NOT_ALPHANUMERIC[data] | (data - 0x30 < 10), 0x20, LOWER[data]).astype(np.uint32)
    return (data[:-2] * np.uint32(961) + data[1:-1] * np.uint32(31 * 257) + data[2:] * np.uint32(40503)) % np.uint32(CODES)


def fit_letters(texts: DataFrame, sample: int = SAMPLE_TEXTS, text_col: str = "text", lang_col: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages and the log likelihood of each letter triple in them.

    Fitted on ``sample`` different texts of each language, chosen by hash, and
    on at most ``SAMPLE_CHARS`` characters of each.
    """
    rows = texts.where(F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("key"))
    # Keys are ranked first, for all languages at once, so that only the sample's texts leave the tasks.
    place = F.row_number().over(Window.partitionBy("lang").orderBy("key"))
    keys = rows.select("lang", "key").distinct().withColumn("place", place).where(F.col("place") <= sample).select("lang", "key")
    picked = rows.join(F.broadcast(keys), ["lang", "key"]).groupBy("lang", "key").agg(F.min(stretch("text", SAMPLE_CHARS)).alias("text"))
    counts: dict[str, np.ndarray] = {}
    for row in picked.select("lang", "text").toLocalIterator():
        own = counts.setdefault(row.lang, np.full(CODES, 0.1))
        own += np.bincount(_trigrams(row.text or "").astype(np.int64), minlength=CODES)
    langs = sorted(counts)
    return langs, np.array([np.log(counts[lang] / counts[lang].sum()) for lang in langs], np.float64).reshape(-1, CODES).T.copy()


def page_languages(pages: DataFrame, langs: list[str], letters: np.ndarray, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Most probable language of every page, with its probability.

    Multiplies four kinds of evidence by Bayes' rule: the likelihood of the
    page's letters; the language its mark-up declares, by how often pages of
    each language declare it; and its host's prior.  Hosts lean on their
    address suffix (such as ``de``), suffixes on all pages, the more so the
    fewer pages they have.  Priors are sums, per group, of what the letters
    alone say, without the page itself.  Host and declaration together count
    for less than a clear text.

    Returns ``page_id``, ``lang``, ``probability``, ``text_lang`` (by letters
    alone), ``declared`` and ``host``.  Pages without text or address are
    judged by the rest.  Repeated rows are each judged; other columns are
    ignored.  Without languages to tell apart, ``lang`` and ``text_lang`` are
    NULL and the probability is 0.
    """
    n = len(langs)
    def read(batches):
        for batch in batches:
            evidence = []
            for page in batch.column(1):
                codes = _trigrams(page_text(page.as_py() or ""))
                score = letters[codes].sum(axis=0) * TEXT_WEIGHT if len(codes) > 2 else np.zeros(n)
                evidence.append(np.maximum(score - score.max(), -MAX_TEXT_EVIDENCE))
            yield pa.record_batch([batch.column(0), pa.array(evidence, pa.list_(pa.float64())), batch.column(2), batch.column(3)], names=["page_id", "text", "declared", "host"])

    declared = F.nullif(F.lower(F.regexp_extract(html_col, DECLARED, 1)), F.lit(""))
    host = F.nullif(F.lower(F.regexp_extract(url_col, HOST, 1)), F.lit(""))
    if not n:
        unknown = F.lit(None).cast("string")
        return pages.select(F.col(id_col).cast("long").alias("page_id"), unknown.alias("lang"), F.lit(0.0).alias("probability"), unknown.alias("text_lang"), declared.alias("declared"), host.alias("host"))
    scored = pages.select(F.col(id_col).cast("long").alias("page_id"), html_col, declared.alias("declared"), host.alias("host"))
    scored = scored.mapInArrow(read, "page_id long, text array<double>, declared string, host string")
    total = F.aggregate("text", F.lit(0.0), lambda s, x: s + F.exp(x))
    scored = scored.withColumn("share", F.transform("text", lambda x: F.exp(x) / total))
    scored = cut_lineage(scored.withColumn("host", F.coalesce("host", F.lit(""))).withColumn("declared", F.coalesce("declared", F.lit(""))).withColumn("suffix", F.substring_index("host", ".", -1)))

    def sums(*keys):
        return scored.groupBy(*keys).agg(F.array(*[F.sum(F.col("share")[i]) for i in range(n)]).alias("_".join(["by", *keys])))

    def smoothed(own, wider, weight):
        """Shares of ``own`` counts, with ``weight`` pages of the wider shares added."""
        size = F.aggregate(own, F.lit(0.0), lambda s, x: s + x) + weight
        return F.zip_with(own, wider, lambda x, y: (F.greatest(x, F.lit(0.0)) + weight * y) / size)

    by_all = sums().first()[0]
    n_pages = max(1e-9, sum(x or 0 for x in by_all))
    overall = F.array(*[F.lit(((x or 0) + 1) / (n_pages + n)) for x in by_all])
    joined = scored.join(sums("host"), "host").join(sums("suffix"), "suffix").join(sums("declared"), "declared")
    others = F.zip_with("by_host", "share", lambda x, y: x - y)
    prior = smoothed(others, smoothed(F.col("by_suffix"), overall, SUFFIX_PRIOR_PAGES), HOST_PRIOR_PAGES)
    in_lang = F.array(*[F.lit(x or 0.0) for x in by_all])
    claim = F.zip_with(F.zip_with("by_declared", "share", lambda x, y: F.greatest(x - y, F.lit(0.0))), in_lang, lambda x, y: (x + DECLARED_PRIOR_PAGES / n) / (y + DECLARED_PRIOR_PAGES))
    joined = joined.withColumn("prior", prior).withColumn("claim", claim)
    joined = joined.withColumn("other", F.zip_with("prior", "claim", lambda x, y: F.log(x) + F.log(y))).withColumn("most", F.array_max("other"))
    joined = joined.withColumn("score", F.zip_with("text", "other", lambda x, y: x + F.greatest(y - F.col("most"), F.lit(-MAX_OTHER_EVIDENCE))))
    best = F.array_max("score")
    names = F.array(*map(F.lit, langs))

    def winner(scores):
        return F.element_at(names, F.array_position(scores, F.array_max(scores)).cast("int"))

    return joined.select(
        "page_id", winner(F.col("score")).alias("lang"), (1 / F.aggregate("score", F.lit(0.0), lambda s, x: s + F.exp(x - best))).alias("probability"),
        winner(F.col("text")).alias("text_lang"), F.nullif("declared", F.lit("")).alias("declared"), F.nullif("host", F.lit("")).alias("host"),
    )


def languages_of_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every web page, with letters learned from labelled documents."""
    langs, letters = fit_letters(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return page_languages(spark.read.parquet(f"{tables_dir}/pages.parquet"), langs, letters)
