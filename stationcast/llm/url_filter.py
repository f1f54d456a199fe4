"""Allow or block pages by URL, applying explicit rules first and falling back to a character n-gram model."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.llm.columns import ascii_lower
from stationcast.llm.tables import quoted_columns, stored

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_NGRAM_SIZES = (3, 4, 5)


@dataclass(frozen=True)
class UrlRule:
    """The ``verdict``, allow or block, for the paths that start with ``path`` on ``host`` and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"A verdict is allow or block, not {self.verdict!r}.")

    @property
    def name(self) -> str:
        """The host and path, as shown in the ``rule`` output column."""
        return self.host + self.path


class UrlModel:
    """Logistic regression on the hashed character n-grams of host and path.

    Trains on at most ``max_examples`` distinct rows, sampled by hash, from the ``url`` and ``verdict`` columns of
    ``labelled_df``. Verdicts other than allow or block are ignored, and a URL with both labels counts once for each.
    If no training examples remain, every URL scores 0.
    """

    def __init__(
        self,
        labelled_df: DataFrame,
        *,
        max_examples: int = 20_000,
        hash_bits: int = 16,
        l2: float = 0.001,
    ) -> None:
        examples_df = labelled_df.filter(
            F.col("verdict").isin("allow", "block")
        ).select(
            *_parse_host_and_path(),
            (F.col("verdict") == "block").cast("double").alias("label"),
        )
        sample_df = (
            examples_df.distinct()
            .orderBy(F.xxhash64("host", "path"), "label")
            .limit(max_examples)
        )
        training_df = stored(sample_df, "url-examples")
        self._hashing = HashingTF(
            inputCol="grams",
            outputCol="features",
            numFeatures=1 << hash_bits,
            binary=True,
        )
        features_df = self._hashing.transform(
            training_df.select("label", _url_ngrams())
        )
        estimator = LogisticRegression(
            regParam=l2, standardization=False, maxIter=50, family="binomial"
        )
        self._fitted = None if training_df.isEmpty() else estimator.fit(features_df)

    def score(self, urls_df: DataFrame) -> DataFrame:
        """Add ``block_score``, from 0 to 1, to a DataFrame with ``host`` and ``path`` columns."""
        if self._fitted is None:
            return urls_df.withColumn("block_score", F.lit(0.0))
        ngrams_df = urls_df.select(
            F.struct(*quoted_columns(urls_df.drop("block_score"))).alias("row"),
            _url_ngrams(),
        )
        scored_df = self._fitted.transform(self._hashing.transform(ngrams_df))
        return scored_df.select(
            "row.*", vector_to_array(F.col("probability"))[1].alias("block_score")
        )


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Parse ``url`` into ``host`` and ``path``, and add the matching ``rule`` and ``verdict`` (null if none matches).

    The host follows the first ``://`` and is ASCII-lowercased. The path excludes the query and fragment. Both are
    empty if the URL is null or has no ``://``. The longest matching rule takes precedence, with ties broken by
    order in ``rules``.
    """
    host, path = F.col("host"), F.col("path")
    rule_matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    best_match = F.coalesce(
        *rule_matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    parsed_df = pages.withColumns(dict(zip(("host", "path"), _parse_host_and_path())))
    return parsed_df.withColumns(
        {"rule": best_match["rule"], "verdict": best_match["verdict"]}
    )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel,
    *,
    threshold: float = 0.5,
) -> DataFrame:
    """Run ``apply_rules`` and add ``block_score``. Unmatched URLs are blocked if they score at least ``threshold``.

    Rows are classified independently, so null and duplicate IDs pass through. A null URL is scored as an empty
    string, and long URLs are not truncated.
    """
    model_verdict = F.when(F.col("block_score") >= threshold, "block").otherwise(
        "allow"
    )
    return model.score(apply_rules(pages, rules)).withColumn(
        "verdict", F.coalesce("verdict", model_verdict)
    )


def _parse_host_and_path() -> tuple[Column, Column]:
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    return ascii_lower(host).alias("host"), path.alias("path")


def _url_ngrams() -> Column:
    """Return the character n-grams of the concatenated host and path.

    Runs of digits are normalized to ``0`` and runs of punctuation to ``.``, so a word yields the same n-grams
    wherever it appears in the URL.
    """
    url = ascii_lower(F.concat(F.lit("."), "host", "path", F.lit(".")))
    url = F.regexp_replace(F.regexp_replace(url, "[0-9]+", "0"), r"\p{Punct}+", ".")
    return F.concat(
        *(F.regexp_extract_all(url, F.lit(f"(?s)(?=(.{{{n}}}))")) for n in _NGRAM_SIZES)
    ).alias("grams")
