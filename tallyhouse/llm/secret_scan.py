"""Credential detection and redaction using only Spark SQL functions.

A high-recall regex extracts candidates, and a random forest filters out false positives: digests,
ids, long words, code and placeholders. Spark ML trains the forest on labelled findings. Its trees
are then compiled into one SQL expression, so each text is scanned and redacted within its own row.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.columns import chunk_array, let, sanitize_text
from tallyhouse.sources.scratch import materialize

# Matches a private key, the value in an assignment, or any long run of key-like characters.
_CANDIDATE_PATTERN = "|".join(
    [
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\w+/=\s\\]++(?:-----END [A-Z ]{0,20}KEY-----)?",
        r"""(?<=[=: "'])(?<=[=:] ?["']?)[^\s"'`,;:=/][^\s"'`,;:=@&]{5,}+={0,2}(?![\w:])""",
        r"(?<![\w+/-])[\w+/-]{20,}+(?:\.[\w-]{10,}+){0,2}(?:={1,2}(?!\w))?",
    ]
)

# Key prefixes used by well-known services.
KEY_PREFIXES = (
    "AKIA",
    "ASIA",
    "AIza",
    "ghp_",
    "glpat-",
    "sk_live_",
    "xoxb-",
    "hf_",
    "eyJ",
)

# Context keywords that suggest a nearby value is a credential or a non-secret identifier.
_CREDENTIAL_WORDS = (
    r"secret|token|passw|pwd|passphrase|credential|bearer|auth(?!or\b)|key|://\w+:$"
)
_IDENTIFIER_WORDS = r"sha-?\d|md5|hash|digest|checksum|commit|revision|etag|integrity|(?<![a-z])id\b|uuid"
# Unlike "key" and "token", these almost always indicate a credential.
_STRONG_CREDENTIAL_WORDS = "secret|passw|pwd|passphrase|credential"
# Path patterns for files that typically contain dummy values and real values, respectively.
_SAMPLE_PATHS = "test|example|sample|fixture|mock|docs?/|readme|lock"
_CONFIG_PATHS = "\\.env|config|setting|credential|secret|deploy|prod"

# Common words in identifiers, paths and placeholders.
DICTIONARY = tuple("""
    abstract access account admin and api application auth base build cache change class client code
    com config connection context controller create data default dummy enter env error event example
    exception factory fake false file for from get handler here http image index input insert
    instance interface internal ing international item key lib list local main manager ment message
    model module name ness new none not null number object option output package page password path
    placeholder private project provider public read redacted replace request required resource
    response result sample secret server service session set setting share source src string system
    test text the this time tion token true type update url user usr value version with write your
    """.split())

_FINDING_COLUMNS = ["value", "before", "after", "path"]
_CONTEXT_CHARS = 32


@dataclass(frozen=True)
class SecretForest:
    """A random forest compiled to SQL.

    Each tree is an expression that returns 1 or 0 for the ``features`` of a candidate named ``it``.
    """

    trees: Sequence[str]
    dictionary: Sequence[str]

    def judge(self, candidates_col: str) -> Column:
        """Score each candidate in the given array column.

        Replaces ``features`` with ``score``, the fraction of trees that predict a secret.
        """
        score_sql = f"({' + '.join(self.trees)}) / {len(self.trees)}D"
        struct_sql = f"struct(it.value value, it.before before, it.after after, {score_sql} AS score)"
        return F.expr(f"transform({candidates_col}, it -> {struct_sql})")


def train_secret_forest(
    findings: DataFrame,
    dictionary: Sequence[str] = DICTIONARY,
    n_trees: int = 21,
    max_depth: int = 10,
    seed: int = 0,
) -> SecretForest:
    """Train a random forest secret classifier on all labelled ``findings``.

    Each finding has a ``value``, the text ``before`` and ``after`` it, a ``path`` and the label
    ``is_secret``. Unlabelled rows are ignored, and other nulls are treated as empty strings.
    """
    finding = F.struct(*(sanitize_text(name).alias(name) for name in _FINDING_COLUMNS))
    features = let(finding, lambda col: _extract_features(col, dictionary))
    findings = findings.filter(F.col("is_secret").isNotNull())
    label = F.col("is_secret").cast("double").alias("label")
    train_df = materialize(findings.select(features.alias("features"), label))
    if train_df.isEmpty():
        raise ValueError("there are no labelled findings to learn from")
    # Fix the row order and partition count so that training is reproducible on any cluster.
    n_partitions = train_df.count() // 100_000 + 4
    train_df = train_df.repartition(n_partitions, "features").sortWithinPartitions(
        "features", "label"
    )
    classifier = RandomForestClassifier(numTrees=n_trees, maxDepth=max_depth, seed=seed)
    classifier = classifier.setFeatureSubsetStrategy("0.5")
    model = classifier.fit(train_df.withColumn("features", array_to_vector("features")))
    tree_dumps = (iter(tree.toDebugString.splitlines()[1:]) for tree in model.trees)
    return SecretForest(tuple(map(_tree_to_sql, tree_dumps)), dictionary)


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Consume the next subtree from a tree's ``toDebugString`` lines and convert it to SQL."""
    line = next(lines).strip()
    if line.startswith("Predict: "):
        return str(round(float(line.removeprefix("Predict: "))))
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left = _tree_to_sql(lines)
    _ = next(lines)
    right = _tree_to_sql(lines)
    return f"if(it.features[{feature}] <= {threshold}D, {left}, {right})"


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path_col: str = "source",
    threshold: float = 0.5,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Scan each document for secrets, without a shuffle.

    Returns ``doc_id``, ``n_candidates``, ``secrets`` and ``redacted_text`` for every input row,
    including duplicates. Each secret has a ``start`` (0-based) and ``length`` in code points, and a
    ``score``: the fraction of trees that vote for it, which must exceed ``threshold``.

    ``path_col`` names the column holding the source path; a null path is treated as empty. Null or
    empty text has no secrets and is returned unchanged. Long texts are not truncated. Other columns
    are ignored, and empty input gives an empty result.
    """
    return _score_candidates(docs, forest, path_col).select(
        "row.doc_id",
        F.size("candidates").cast("long").alias("n_candidates"),
        F.filter(_candidate_spans(), lambda span: span["score"] > threshold).alias(
            "secrets"
        ),
        _redacted_text(threshold, mask)
        .otherwise(F.col("row.text"))
        .alias("redacted_text"),
    )


def redact_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path_col: str = "source",
    threshold: float = 0.5,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Replace secrets found by ``scan_secrets`` with ``mask``, updating ``n_chars`` if present."""
    redacted_df = _score_candidates(docs, forest, path_col).select(
        "row", _redacted_text(threshold, mask).alias("redacted")
    )
    updates = {"text": F.col("redacted"), "n_chars": F.length("redacted")}
    original_cols = {name: F.col("row")[name] for name in docs.columns}
    return redacted_df.select(
        [
            (F.coalesce(updates[name], value) if name in updates else value).alias(name)
            for name, value in original_cols.items()
        ]
    )


def _score_candidates(
    docs: DataFrame, forest: SecretForest, path_col: str
) -> DataFrame:
    """Return each input row as a ``row`` struct alongside its scored ``candidates``.

    Each candidate has a ``value``, a ``score``, and the text ``before`` and ``after`` it, up to the
    adjacent candidates.
    """

    def featurize(values: Column, gaps: Column, index: Column) -> Column:
        value = F.get(values, index)
        gap = F.get(gaps, index)
        after = F.get(gaps, index + 1)
        # Include the previous candidate as context: it may be a long name assigned this value.
        before = F.concat_ws("", F.get(values, index - 1), gap)
        fields = zip((value, before, after, sanitize_text(path_col)), _FINDING_COLUMNS)
        finding = F.struct(*(field.alias(name) for field, name in fields))
        features = let(
            finding, lambda col: _extract_features(col, forest.dictionary)
        ).alias("features")
        return F.struct(
            value.alias("value"), gap.alias("before"), after.alias("after"), features
        )

    def featurize_all(values: Column) -> Column:
        gaps = F.when(F.size(values) > 0, F.split(sanitize_text(), _CANDIDATE_PATTERN))
        return let(
            gaps,
            lambda col: F.transform(values, lambda _, i: featurize(values, col, i)),
        )

    candidates = let(
        F.regexp_extract_all(sanitize_text(), F.lit(_CANDIDATE_PATTERN), 0),
        featurize_all,
    )
    candidates_df = docs.select(F.struct("*").alias("row"), candidates.alias("found"))
    return candidates_df.select("row", forest.judge("found").alias("candidates"))


def _extract_features(finding: Column, dictionary: Sequence[str]) -> Column:
    value, before, after, path = (finding[name] for name in _FINDING_COLUMNS)
    length = F.greatest(F.length(value), F.lit(1))

    def match_rate(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    def coverage(pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(value, pattern, "")) / length

    def keyword_proximity(keywords: str) -> Column:
        """Score how close the last preceding keyword ends to the value, or 0 if there is none."""
        line = F.substring_index(F.right(before, F.lit(_CONTEXT_CHARS)), "\n", -1)
        padded = F.lpad(line, _CONTEXT_CHARS, " ")
        return F.length(F.regexp_extract(padded, f"(?is)^.*(?:{keywords})", 0))

    longest_first = sorted(dictionary, key=len, reverse=True)
    dictionary_pattern = "(?i)" + "|".join(rf"\Q{word}\E" for word in longest_first)
    right_context = F.substring_index(F.left(after, F.lit(_CONTEXT_CHARS)), "\n", 1)
    features = [
        length,
        match_rate("[0-9]"),
        match_rate("[A-Z]"),
        match_rate("[0-9a-fA-F]"),
        match_rate("[^0-9a-zA-Z]"),
        value.rlike(f"^(?:{'|'.join(KEY_PREFIXES)})"),
        # Character transitions: letter/digit, lowercase to uppercase, uppercase that does not
        # start a word, consonant to consonant, letter to rare letter, and repeated character.
        match_rate("[a-zA-Z](?=[0-9])|[0-9](?=[a-zA-Z])"),
        match_rate("[a-z](?=[A-Z])"),
        match_rate("[A-Z](?=[a-z][^a-z]|[A-Z][a-z])"),
        match_rate("(?i)[a-z&&[^aeiouy]](?=[a-z&&[^aeiouy]])"),
        match_rate("(?i)[a-z](?=[jkqvwxz])"),
        match_rate(r"(.)(?=\1)"),
        coverage(dictionary_pattern),
        coverage("[A-Z]?[a-z]{3,}"),
        # Source code indicators: name separators, brackets, escapes, and an unquoted value.
        match_rate("[._]"),
        match_rate(r"[()\[\]]"),
        value.contains("\\") | before.endswith("\\"),
        F.right(before, F.lit(1)).isin('"', "'"),
        path.rlike(f"(?i){_SAMPLE_PATHS}"),
        path.rlike(f"(?i){_CONFIG_PATHS}"),
        keyword_proximity(_CREDENTIAL_WORDS),
        keyword_proximity(_STRONG_CREDENTIAL_WORDS),
        keyword_proximity(_IDENTIFIER_WORDS),
        F.right(before, F.lit(3)).rlike("""[=:] ?["']?$"""),
        right_context.rlike(f"(?i){_CREDENTIAL_WORDS}"),
        right_context.rlike(f"(?i){_IDENTIFIER_WORDS}"),
    ]
    return F.array(*(feature.cast("double") for feature in features))


def _candidate_spans() -> Column:
    """Return the ``start``, ``length`` and ``score`` of every candidate."""

    def end_offset(spans: Column) -> Column:
        last = F.try_element_at(spans, F.lit(-1))
        return last["start"] + last["length"]

    # Each append copies the array, so append in chunks to handle texts with many candidates.
    def append_chunk(acc: Column, chunk: Column) -> Column:
        def append_span(spans: Column, candidate: Column) -> Column:
            offset = F.coalesce(end_offset(spans), end_offset(acc), F.lit(0))
            span = F.struct(
                (offset + F.length(candidate["before"])).alias("start"),
                F.length(candidate["value"]).alias("length"),
                candidate["score"].alias("score"),
            )
            return F.concat(spans, F.array(span))

        return F.concat(acc, F.aggregate(chunk, empty_spans, append_span))

    empty_spans = F.array().cast(
        "array<struct<start: int, length: int, score: double>>"
    )
    return F.aggregate(chunk_array(F.col("candidates"), 256), empty_spans, append_chunk)


def _redacted_text(threshold: float, mask: str) -> Column:
    """Return the text with secrets masked, or null if it contains no secrets."""

    def redact_segment(candidate: Column) -> Column:
        value = F.when(candidate["score"] > threshold, mask).otherwise(
            candidate["value"]
        )
        return F.concat(candidate["before"], value)

    suffix = F.try_element_at("candidates.after", F.lit(-1))
    masked = F.concat_ws("", F.transform("candidates", redact_segment), suffix)
    return F.when(F.array_max("candidates.score") > threshold, masked)
