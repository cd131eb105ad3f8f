"""Detect each file's licence from its own notice, falling back to the nearest licence file up the directory tree."""

import math
from collections import Counter
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenbooks.llm.license_templates import standard_templates
from evenbooks.llm.term_counts import document_frequencies
from evenbooks.operators.skew import broadcast_if_small
from evenbooks.scratch import materialize_as_table, temporary_tables

UNRECOGNISED = "NOASSERTION"

# Licence file names, and keywords that cover nearly every sentence of a legal notice.
_LICENSE_FILE_PATTERN = r"(?i)^(?:(?:un)?licen[cs]e|copying)(?:[-_][\w-]+)?(?:\.(?:txt|md|rst|lesser|lib))?$"
_LEGAL_KEYWORD_PATTERN = (
    # Look ahead for the first two letters of the keywords below to skip the alternation at most positions.
    r"(?i)(?=[cdglprsw][aceiopru])"
    r"(?:licen[cs]|right|permi[st]|distribut|warrant|liab|software|contributor|disclaim|public domain"
    r"|creative commons|\bcc[ -]?(?:by|0)|gpl)"
)
_SENTENCE_END_PATTERN = r"\n|(?<=[.!?]) +"
# Maximum distance, in sentences or lines, between consecutive legal sentences of one header.
_HEADER_GAP = 5
# Title candidates for a licence file: its first one or two lines that contain a letter.
_TITLES = (r"\A\P{L}*+[^\n]*+", r"\A(?:\P{L}*+[^\n]*+){2}")
_TITLE_MATCH_THRESHOLD = 0.95
# Picking the best window inflates similarity, so a window must cover most of a template's distinctive terms.
# This avoids false positives such as "all rights to".
_WINDOW_SHARE = 2 / 3
# Passages of up to this many words are scored first. This affects only evaluation order, not results.
_SHORT_PASSAGE_WORDS = 40

_PASSAGE_KEY = ["passage", "kind"]
_TEMPLATE_KEY = ["license", "template"]


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, min_similarity: float = 0.5
) -> DataFrame:
    """Detect the licence of each file, given its `doc_id`, slash-separated `path` and `text`.

    Each legal sentence in the full text, each run of such sentences (a header) and each licence file is
    compared with `templates` (`license`, `text`) by TF-IDF cosine similarity over word unigrams and bigrams.
    A sliding window of the template's length also runs over each header and its context, to find notices
    embedded in longer sentences or split across lines. IDF is computed over the full text of all files, so
    similarities depend on the corpus. Common boilerplate such as "licensed under the" does not match by itself.

    A licence file whose title matches a template gets that licence, regardless of others it cites or bundles.
    Otherwise, among matches of at least `min_similarity`, the one covering the most text is selected; ties
    go to the name that sorts last. A file without a match inherits from the nearest directory with a licence
    file, starting with its own. An unmatched licence file yields `NOASSERTION` and overrides those above it.

    Returns one row per input row with `doc_id`, `path`, `license`, `similarity`, `origin` (`own` or
    `inherited`) and the source `license_path`; the last four are null if no licence is found. Null or empty
    text has no notice, and a null path inherits nothing. Duplicate rows and null ids need no special
    handling, empty input returns no rows, and other columns are ignored.
    """
    path_parts = F.filter(F.split("path", "/"), lambda part: ~part.isin("", "."))
    files_with_dirs = files.select(
        "doc_id",
        "path",
        F.array_join(
            F.slice(path_parts, 1, F.greatest(F.size(path_parts) - 1, F.lit(0))), "/"
        ).alias("directory"),
        F.coalesce(
            F.try_element_at(path_parts, F.lit(-1)).rlike(_LICENSE_FILE_PATTERN),
            F.lit(False),
        ).alias("is_license_file"),
        "text",
    )
    # Millions of files can share a header, so deduplicate and join on a hash of each file's notices.
    notice_hash = F.when(
        F.size("passages") > 0,
        F.md5(F.to_json(F.struct("titles", "passages", "contexts"))),
    )
    parsed_files = materialize_as_table(
        _with_passages(files_with_dirs).withColumn("notice", notice_hash)
    )
    passages = materialize_as_table(_distinct_passages(parsed_files))
    templates = (
        standard_templates(files.sparkSession) if templates is None else templates
    )
    templates = (
        templates.select("license", F.xxhash64("text").alias("template"), _words())
        .dropna()
        .distinct()
    )
    matches = broadcast_if_small(
        _best_matches(passages, templates, files, parsed_files.count(), min_similarity)
    )

    license_id = F.coalesce("license", F.when(F.col("is_license_file"), UNRECOGNISED))
    own_license = F.when(
        license_id.isNotNull(),
        F.struct("similarity", license_id.alias("license"), "path"),
    )
    scanned = parsed_files.join(matches, "notice", "left").withColumn(
        "own", own_license
    )
    inherited = broadcast_if_small(_nearest_license_files(scanned))
    resolved_license = F.coalesce("own", "inherited")
    return scanned.join(inherited, "directory", "left").select(
        "doc_id",
        "path",
        resolved_license["license"].alias("license"),
        resolved_license["similarity"].alias("similarity"),
        F.when(F.isnotnull("own"), "own")
        .when(F.isnotnull("inherited"), "inherited")
        .alias("origin"),
        resolved_license["path"].alias("license_path"),
    )


def _with_passages(files: DataFrame) -> DataFrame:
    """Replace `text` with `titles` (licence files only), `passages` and `contexts` for the sliding-window search.

    Passages are legal sentences, headers and full licence files. A context is a header plus surrounding sentences.
    """
    legal_indices = F.col("legal")
    sentences = F.col("sentences")

    def is_header_boundary(index: Column, offset: int) -> Column:
        return F.coalesce(
            F.abs(F.get(legal_indices, index + offset) - legal_indices[index])
            > _HEADER_GAP,
            F.lit(True),
        )

    def extract_headers(margin: int) -> Column:
        return F.zip_with(
            F.transform(
                F.filter(legal_indices, lambda _, i: is_header_boundary(i, -1)),
                lambda i: F.greatest(i - margin, F.lit(0)),
            ),
            F.filter(legal_indices, lambda _, i: is_header_boundary(i, 1)),
            lambda first, last: F.array_join(
                F.slice(sentences, first + 1, last + margin - first + 1), " "
            ),
        )

    positions = F.transform(
        sentences,
        lambda sentence, index: F.when(sentence.rlike(_LEGAL_KEYWORD_PATTERN), index),
    )
    full_text = F.array_compact(
        F.array(F.when(F.col("is_license_file"), F.col("text")))
    )
    titles = [
        F.when(F.col("is_license_file"), F.regexp_extract("text", pattern, 0))
        for pattern in _TITLES
    ]
    return (
        files.withColumn("titles", F.array_compact(F.array(*titles)))
        .withColumn(
            "sentences",
            F.when(
                F.col("text").rlike(_LEGAL_KEYWORD_PATTERN),
                F.split("text", _SENTENCE_END_PATTERN),
            ),
        )
        .withColumn("legal", F.coalesce(F.array_compact(positions), F.array()))
        .withColumn(
            "passages",
            F.concat(
                F.transform(legal_indices, lambda i: sentences[i]),
                extract_headers(0),
                full_text,
            ),
        )
        .withColumn("passages", F.array_distinct("passages"))
        .withColumn("contexts", F.array_distinct(extract_headers(_HEADER_GAP // 2)))
        .drop("text", "sentences", "legal")
    )


def _distinct_passages(files: DataFrame) -> DataFrame:
    """Deduplicate passages per `notice`, with `kind` and `words`. The `passage` id is stable only once materialized."""
    passage_index = F.col("passage") - F.col("n_titles")
    kind = (
        F.when(passage_index < 0, "title")
        .when(passage_index < F.col("n_passages"), "whole")
        .otherwise("context")
    )
    texts = F.posexplode(F.concat("titles", "passages", "contexts")).alias(
        "passage", "text"
    )
    return (
        files.dropna(subset="notice")
        .withColumns({"n_titles": F.size("titles"), "n_passages": F.size("passages")})
        .select("notice", "n_titles", "n_passages", texts)
        .select("notice", "passage", kind.alias("kind"), "text")
        .distinct()
        .select(
            "notice", F.monotonically_increasing_id().alias("passage"), "kind", _words()
        )
    )


def _words() -> Column:
    """Tokenize `text` into `words`, normalizing versions such as 2 and 2.0 to the same token."""
    normalized = F.regexp_replace(
        F.replace(F.lower("text"), F.lit("licence"), F.lit("license")),
        r"\.(?<=\d\.)0\b",
        "",
    )
    return F.regexp_extract_all(normalized, F.lit(r"\p{L}+|\d+(?:\.\d+)?"), 0).alias(
        "words"
    )


def _unigrams_and_bigrams() -> Column:
    """Return the unigrams and bigrams of `words`."""
    words = F.col("words")
    bigram_starts = F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0)))
    return F.concat(
        words,
        F.transform(
            bigram_starts,
            lambda word, index: F.concat(word, F.lit(" "), words[index + 1]),
        ),
    )


def _term_frequencies(texts: DataFrame) -> DataFrame:
    """Explode `words` into one row per `term` with its sublinear term frequency `tf`."""
    keys = texts.drop("words").columns
    terms = texts.select(*keys, F.explode(_unigrams_and_bigrams()).alias("term"))
    return terms.groupBy(*keys, "term").agg((1 + F.log(F.count("*"))).alias("tf"))


def _rarities(texts: DataFrame, files: DataFrame, n_files: int) -> DataFrame:
    """Compute the `idf` of each `term` in the `words` of `texts`, over the full text of all files."""
    query_terms = texts.select(F.explode(_unigrams_and_bigrams()).alias("term"))
    # Smooth the IDF so that a notice present in every file still has nonzero weight.
    idf = 1 + F.log((n_files + 1) / (F.col("count") + 1))
    with temporary_tables() as persist:
        counts = document_frequencies(
            query_terms, files.select(F.concat_ws(" ", _words()).alias("text"))
        )
        return broadcast_if_small(counts.select("term", idf.alias("idf")), persist)


def _template_terms(templates: DataFrame, term_idfs: DataFrame) -> DataFrame:
    """Return each template's terms with their L2-normalized `template_weight` and `share` of its distinctiveness.

    Shares sum to one per template and are larger for terms used by fewer licences; "licensed under" is near zero.
    """
    template_window = Window.partitionBy(*_TEMPLATE_KEY)
    licenses_per_term = F.size(
        F.collect_set("license").over(Window.partitionBy("term"))
    )
    distinctiveness = (
        F.log((templates.select("license").distinct().count() + 1) / licenses_per_term)
        ** 2
    )
    weight = F.col("tf") * F.col("idf")
    return materialize_as_table(
        _term_frequencies(
            templates.withColumn("length", F.size("words")).repartition(1)
        )
        .join(term_idfs, "term")
        .withColumn("share", distinctiveness)
        .withColumn("share", F.col("share") / F.sum("share").over(template_window))
        .withColumn(
            "template_weight", weight / F.sqrt(F.sum(weight**2).over(template_window))
        )
    )


def _best_matches(
    passages: DataFrame,
    templates: DataFrame,
    files: DataFrame,
    n_files: int,
    min_similarity: float,
) -> DataFrame:
    """Return the best-matching `license` and its `similarity` for each `notice`.

    Computing document frequencies is the most expensive step, and nearly all terms come from long passages.
    Short passages are therefore scored first, and the rest are pruned unless their upper bound beats that result.
    """

    def select_best_per_notice(matches: DataFrame) -> DataFrame:
        return (
            _rank_matches(matches, passages)
            .groupBy("notice")
            .agg(F.max("rank").alias("best"))
        )

    is_short = (F.col("kind") == "whole") & (F.size("words") <= _SHORT_PASSAGE_WORDS)
    short_passages = passages.filter(is_short)
    other_passages = passages.filter(~is_short)
    term_idfs = _rarities(
        short_passages.select("words").union(templates.select("words")), files, n_files
    )
    template_terms = _template_terms(templates, term_idfs)
    matches = _select_best_template(
        _score_candidates(short_passages, template_terms, term_idfs, min_similarity)
    )

    upper_bounds = _score_candidates(
        other_passages,
        template_terms,
        broadcast_if_small(template_terms.select("term", "idf").distinct()),
        min_similarity,
    )
    ranked_bounds = _rank_matches(upper_bounds, passages).join(
        select_best_per_notice(matches), "notice", "left"
    )
    candidates = ranked_bounds.filter(
        F.isnull("best") | (F.col("rank") > F.col("best"))
    )
    candidate_passages = materialize_as_table(
        other_passages.join(
            broadcast_if_small(candidates.select("passage").distinct()),
            "passage",
            "semi",
        )
    )
    if not candidate_passages.isEmpty():
        term_idfs = _rarities(candidate_passages, files, n_files)
        scored = _score_candidates(
            candidate_passages, template_terms, term_idfs, min_similarity
        )
        is_context = F.col("kind") == "context"
        window_matches = _window_matches(
            scored.filter(is_context),
            candidate_passages,
            template_terms,
            term_idfs,
            min_similarity,
        )
        matches = matches.union(
            _select_best_template(scored.filter(~is_context))
        ).unionByName(window_matches)
    return select_best_per_notice(matches).select(
        "notice", "best.license", "best.similarity"
    )


def _score_candidates(
    passages: DataFrame,
    template_terms: DataFrame,
    term_idfs: DataFrame,
    min_similarity: float,
) -> DataFrame:
    """Return candidate passage-template pairs with their `similarity` and number of shared `terms`.

    For a context, the similarity is an upper bound over its windows. Terms missing from `term_idfs` default
    to the minimum IDF, which can only overestimate similarity as long as no template contains them.
    """
    posting = F.struct(*_TEMPLATE_KEY, "template_weight", "share")
    inverted_index = broadcast_if_small(
        template_terms.groupBy("term").agg(F.collect_list(posting).alias("postings"))
    )
    # Repartition before exploding, so each passage's terms stay in one partition for all the steps below.
    terms = _term_frequencies(passages.repartition(*_PASSAGE_KEY)).join(
        term_idfs, "term", "left"
    )
    weight = F.col("tf") * F.nvl("idf", F.lit(1.0))
    is_context = F.col("kind") == "context"
    cosine = F.sum(F.col("weight") * F.col("template_weight"))
    similarity = F.round(
        F.when(is_context, F.sqrt(F.sum(F.col("template_weight") ** 2))).otherwise(
            cosine
        ),
        6,
    )
    # Shares are squared weights, so their square root is comparable to a cosine similarity.
    is_match = F.least("similarity", F.sqrt("share")) >= min_similarity
    return materialize_as_table(
        terms.withColumn(
            "weight",
            weight / F.sqrt(F.sum(weight**2).over(Window.partitionBy(*_PASSAGE_KEY))),
        )
        .join(inverted_index, "term")
        .select(*_PASSAGE_KEY, "weight", F.inline("postings"))
        .groupBy(*_PASSAGE_KEY, *_TEMPLATE_KEY)
        .agg(
            similarity.alias("similarity"),
            F.count("*").alias("terms"),
            F.sum("share").alias("share"),
        )
        # A window cannot cover more of a template than its full context does.
        .filter(F.when(is_context, F.col("share") >= _WINDOW_SHARE).otherwise(is_match))
        .drop("share")
    )


def _select_best_template(scores: DataFrame) -> DataFrame:
    """Return the `similarity`, `license` and `terms` of the most similar template for each passage."""
    best_match = F.max(F.struct("similarity", "license", "terms"))
    return (
        scores.groupBy(*_PASSAGE_KEY)
        .agg(best_match.alias("closest"))
        .select(*_PASSAGE_KEY, "closest.*")
    )


def _rank_matches(matches: DataFrame, passages: DataFrame) -> DataFrame:
    """Return each match's `notice`, `passage` and `rank`. The highest rank determines a notice's licence."""
    is_title_match = (F.col("kind") == "title") & (
        F.col("similarity") >= _TITLE_MATCH_THRESHOLD
    )
    rank = F.struct(
        is_title_match,
        F.col("similarity") * F.col("terms"),
        "similarity",
        "license",
        "terms",
    )
    return matches.select("passage", rank.alias("rank")).join(
        passages.select("passage", "notice"), "passage"
    )


def _window_matches(
    candidates: DataFrame,
    passages: DataFrame,
    template_terms: DataFrame,
    term_idfs: DataFrame,
    min_similarity: float,
) -> DataFrame:
    """Return the passage-template candidates that have a matching window, with its `similarity` and `terms`."""

    def collect_term_map(column: str) -> Column:
        return F.map_from_entries(F.collect_list(F.struct("term", column))).alias(
            column
        )

    contexts = passages.join(candidates, _PASSAGE_KEY, "semi").repartition(
        *_PASSAGE_KEY
    )
    idf_maps = (
        _term_frequencies(contexts)
        .join(term_idfs, "term")
        .groupBy(*_PASSAGE_KEY)
        .agg(collect_term_map("idf"))
    )
    template_vectors = template_terms.groupBy(*_TEMPLATE_KEY, "length").agg(
        collect_term_map("template_weight"), collect_term_map("share")
    )
    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for the filter on its result.
    best_window_udf = F.udf(
        _best_window, "similarity double, terms long", useArrow=False
    ).asNondeterministic()
    best_window = best_window_udf(
        "words", "idf", "length", "template_weight", "share", F.lit(min_similarity)
    )
    pairs = contexts.join(idf_maps, _PASSAGE_KEY).join(
        candidates.select(*_PASSAGE_KEY, *_TEMPLATE_KEY), _PASSAGE_KEY
    )
    scored = pairs.join(broadcast_if_small(template_vectors), _TEMPLATE_KEY).withColumn(
        "found", best_window
    )
    return scored.dropna(subset="found").select(*_PASSAGE_KEY, "license", "found.*")


def _best_window(
    words: list[str],
    idf: dict,
    length: int,
    template: dict,
    shares: dict,
    min_similarity: float,
) -> tuple[float, int] | None:
    """Return the cosine similarity and shared term count of the best matching `length`-word window, or None."""
    counts, matches = Counter(), []
    dot_product = squared_norm = coverage = n_shared = 0
    bigrams = [" ".join(pair) for pair in pairwise(words)]
    for end, word in enumerate(words):
        updates = [(word, 1), (bigrams[end - 1], 1)] if end else [(word, 1)]
        if end >= length:
            updates += [(words[end - length], -1), (bigrams[end - length], -1)]
        for term, delta in updates:
            old_weight, new_weight = (
                n and (1 + math.log(n)) * idf[term]
                for n in (counts[term], counts[term] + delta)
            )
            counts[term] += delta
            squared_norm += new_weight**2 - old_weight**2
            if term in template:
                dot_product += (new_weight - old_weight) * template[term]
                if not (old_weight and new_weight):
                    coverage = coverage + delta * shares[term]
                    n_shared = n_shared + delta
        if end + 1 >= min(length, len(words)) and coverage >= _WINDOW_SHARE:
            matches.append((round(dot_product / math.sqrt(squared_norm), 6), n_shared))
    return max((match for match in matches if match[0] >= min_similarity), default=None)


def _nearest_license_files(scanned: DataFrame) -> DataFrame:
    """Map each `directory` to its `inherited` licence: the best match in the nearest ancestor with a licence file."""
    license_files_by_dir = scanned.filter("is_license_file").groupBy(
        F.col("directory").alias("ancestor")
    )
    path_parts = F.array_remove(F.split("directory", "/"), "")
    return (
        scanned.select("directory")
        .dropna()
        .distinct()
        .withColumn("depth", F.explode(F.sequence(F.lit(0), F.size(path_parts))))
        .withColumn(
            "ancestor", F.array_join(F.slice(path_parts, 1, F.col("depth")), "/")
        )
        .join(
            broadcast_if_small(license_files_by_dir.agg(F.max("own").alias("finding"))),
            "ancestor",
        )
        .groupBy("directory")
        .agg(F.max_by("finding", "depth").alias("inherited"))
    )
