"""Licence detection by TF-IDF cosine similarity to templates, with inheritance from licence files in parent folders.

Implemented entirely in Spark SQL. Each distinct notice is scored once and ancestors are looked up once per folder,
so neither a common header nor a large repository causes task skew.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabstand.llm.corpus import sanitized_text
from cabstand.llm.license_templates import TEMPLATES
from cabstand.operators.joins import broadcast_if_small
from cabstand.scratch import Workspace, materialize
from cabstand.session import create_local_df

# SPDX value for licence terms that exist but could not be identified.
UNRECOGNISED = "NOASSERTION"

# Many licences begin with "All rights reserved", so this applies only when no other licence matches.
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_LICENSE_FILE_PATTERN = r"(?i)^((un)?licen[cs]e|copying|copyright)([-_][\w-]+(\.\d+)*)?(\.(txt|md|rst|lesser))?$"

# Keyword prefixes that identify a line as part of a legal notice.
_LICENSE_KEYWORD_PATTERN = (
    "licen|copyright|rights|spdx|permi(ssion|tted)|warrant|liab|(re)?distribut|public domain|creative commons"
    "|software|conditions|disclaim|endorse|version \\d"
)
_COPYRIGHT_HOLDER_PATTERN = (
    r"copyright\s*(\(c\)|©|\d{4})[^\n]*?(?=\.\s|all rights|licensed|released|\n|$)"
)
_TOKEN_PATTERN = r"\p{L}+|\d+(\.\d+)*"


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_cosine: float = 0.5,
) -> DataFrame:
    """Detect the licence of each file, given its `repo`, slash-separated `path` and `text`.

    Returns `repo`, `path`, `license`, the match's `cosine` similarity, the `evidence` path it was found in, and its
    `origin`: "header" for a notice anywhere in the file's own text, "license_file" for a file named like LICENSE or
    COPYING, or otherwise "inherited" from the licence file in the same folder or its nearest ancestor. The last four
    columns are null if no licence is found. A licence file that matches no template, even an empty one, is
    `UNRECOGNISED` and overrides those in parent folders. Ties are broken by licence name, then path. Null texts and
    paths are treated as empty, rows with a null `repo` form one repository, and duplicate rows each get a result.
    """
    path_parts = F.filter(
        F.split(F.coalesce("path", F.lit("")), "/"), lambda part: ~part.isin("", ".")
    )
    parsed_files = files.select(
        "repo",
        "path",
        path_parts.alias("steps"),
        F.lower(sanitized_text()).alias("text"),
    ).withColumns(
        {
            "folder": F.expr(
                "struct(repo, slice(steps, 1, greatest(size(steps) - 1, 0)) AS steps)"
            ),
            "governs": F.coalesce(
                F.try_element_at("steps", F.lit(-1)).rlike(_LICENSE_FILE_PATTERN),
                F.lit(False),
            ),
        }
    )
    notice = F.when(F.col("governs"), F.col("text")).otherwise(
        _extract_license_lines(F.col("text"))
    )
    file_notices = parsed_files.select(
        "repo",
        "path",
        "folder",
        "governs",
        F.regexp_replace(notice, _COPYRIGHT_HOLDER_PATTERN, "").alias("notice"),
    )
    scanned = materialize(
        file_notices.withColumn("digest", F.expr("unhex(md5(notice))"))
    )

    with Workspace(files.sparkSession) as workspace:
        notices = scanned.filter("notice != ''").select("digest", "notice").distinct()
        matches = materialize(
            _match_templates(notices, templates, min_cosine, workspace)
        )
    scored_files = scanned.filter("governs OR notice != ''").join(
        matches, "digest", "left"
    )
    declared = scored_files.unionByName(
        scanned.filter("NOT governs AND notice = ''"), allowMissingColumns=True
    ).selectExpr(
        "repo",
        "path",
        "folder",
        "governs",
        "cosine",
        f"coalesce(license, IF(governs, '{UNRECOGNISED}', NULL)) license",
    )

    inherited = materialize(
        _find_nearest_license_files(
            scanned.select("folder").distinct(), declared.filter("governs")
        )
    )
    finding_sql = """CASE
        WHEN license IS NOT NULL
            THEN struct(license, cosine, path AS evidence, IF(governs, 'license_file', 'header') AS origin)
        WHEN above IS NOT NULL THEN struct(above.license, above.cosine, above.path AS evidence, 'inherited' AS origin)
    END AS finding"""
    return (
        declared.join(inherited, "folder", "left")
        .selectExpr("repo", "path", finding_sql)
        .select("repo", "path", "finding.*")
    )


def _extract_license_lines(text: Column) -> Column:
    """Extract the lines containing a licence keyword, grouping consecutive lines into paragraphs."""
    lines = F.transform(
        F.split(text, "\n"),
        lambda line: F.when(line.rlike(_LICENSE_KEYWORD_PATTERN), line).otherwise(""),
    )
    return F.btrim(
        F.regexp_replace(F.array_join(lines, "\n"), "\n{3,}", "\n\n"), F.lit("\n")
    )


def _match_templates(
    notices: DataFrame,
    templates: Mapping[str, Sequence[str]],
    min_cosine: float,
    workspace: Workspace,
) -> DataFrame:
    """Return the best `license` and `cosine` per `digest`, preferring the whole notice over one licence paragraph.

    Vectors have one row per term, so dot products are computed by joining with the template terms. Document
    frequencies come from the templates only, so a file's result is independent of the rest of the corpus.
    """
    weights, oov_idf = _template_weights(notices.sparkSession, templates)
    weights = workspace.store(weights)
    idf_lookup = broadcast_if_small(
        workspace.store(weights.select("term", "idf").distinct())
    )

    passages = F.array_distinct(
        F.array_prepend(
            F.split(_extract_license_lines(F.col("notice")), "\n\n"), F.col("notice")
        )
    )
    terms = _term_frequencies(
        notices.select("digest", F.posexplode(passages).alias("view", "notice")),
        "digest",
        "view",
    )
    terms = terms.join(idf_lookup, "term", "left").withColumn(
        "idf", F.coalesce("idf", F.lit(oov_idf))
    )
    vectors = terms.select(
        "digest",
        "view",
        "term",
        _l2_normalized_weight("digest", "view").alias("own_weight"),
    )
    shared_terms = vectors.join(broadcast_if_small(weights), "term").groupBy(
        "digest", "view", "template", "license"
    )
    similarities = shared_terms.agg(
        F.round(F.sum(F.expr("own_weight * weight")), 9).alias("cosine")
    )
    sort_key = F.struct(
        F.col("license") == ALL_RIGHTS_RESERVED,
        F.expr("view > 0"),
        -F.col("cosine"),
        "license",
        "cosine",
    )
    best_matches = (
        similarities.filter(F.col("cosine") >= min_cosine)
        .groupBy("digest")
        .agg(F.min(sort_key).alias("best"))
    )
    return best_matches.select("digest", "best.license", "best.cosine")


def _template_weights(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> tuple[DataFrame, float]:
    """Return TF-IDF weights for the templates and each licence's SPDX tag, and the IDF for out-of-vocabulary terms."""
    texts = [
        (name, text)
        for name, variants in templates.items()
        for text in (*variants, f"SPDX-License-Identifier: {name}")
    ]
    rows = [(index, name, text.lower()) for index, (name, text) in enumerate(texts)]
    templates_df = create_local_df(
        spark, rows, "template int, license string, notice string"
    )
    idf = 1 + F.ln(
        (1 + len(rows)) / (1 + F.count("*").over(Window.partitionBy("term")))
    )
    terms = _term_frequencies(templates_df, "template", "license").withColumn(
        "idf", idf
    )
    return terms.withColumn("weight", _l2_normalized_weight("template")), 1 + math.log(
        1 + len(rows)
    )


def _term_frequencies(notices: DataFrame, *keys: str) -> DataFrame:
    """Compute the sublinear term frequency `tf` of each unigram and bigram `term` in a `notice`."""
    tokenized = notices.select(
        *keys, F.regexp_extract_all("notice", F.lit(_TOKEN_PATTERN), 0).alias("words")
    )
    bigrams = "array_compact(transform(words, (word, i) -> concat(word, ' ', get(words, i + 1))))"
    terms = tokenized.selectExpr(*keys, f"explode(concat(words, {bigrams})) AS term")
    return terms.groupBy(*keys, "term").agg((1 + F.ln(F.count("*"))).alias("tf"))


def _l2_normalized_weight(*keys: str) -> Column:
    weight = F.col("tf") * F.col("idf")
    return weight / F.sqrt(F.sum(weight * weight).over(Window.partitionBy(*keys)))


def _find_nearest_license_files(
    folders: DataFrame, license_files: DataFrame
) -> DataFrame:
    """Return, as `above`, the best licence file in each `folder` or its nearest ancestor. Omit folders with none."""
    sort_key = F.struct(
        F.expr("-coalesce(cosine, 0) AS doubt"), "license", "path", "cosine"
    )
    folder_licenses = license_files.groupBy(F.col("folder").alias("ancestor")).agg(
        F.min(sort_key).alias("above")
    )
    levels = folders.selectExpr(
        "folder", "explode(sequence(0, size(folder.steps))) AS depth"
    )
    ancestors = levels.selectExpr(
        "*", "struct(folder.repo, slice(folder.steps, 1, depth) AS steps) AS ancestor"
    )
    ancestor_licenses = ancestors.join(materialize(folder_licenses), "ancestor")
    return ancestor_licenses.groupBy("folder").agg(
        F.max_by("above", "depth").alias("above")
    )
