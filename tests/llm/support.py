"""Helpers for building small test corpora. All generated text is synthetic."""

import random

from cabstand.session import create_local_df

_SYLLABLES = "ka lo mi ne su ta ri ve do pa gu be zé on al".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "doc row kept rows size label rank runs outcome score ids value name scopes counts removed group".split()


def words(count, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(word_count, seed):
    return " ".join(words(word_count, seed))


def generate_article(word_count, seed):
    """Generate prose-like text with capitalised sentences, full stops and line breaks."""
    rng = random.Random(seed)
    tokens = words(word_count, seed)
    sentences = (
        " ".join(tokens[start : start + 11]).capitalize() + "."
        for start in range(0, word_count, 11)
    )
    return "".join(sentence + rng.choice("   \n") for sentence in sentences).strip()


def documents(spark, rows):
    """Create a DataFrame from `(doc_id, text)` tuples, or from plain texts with their 0-based index as the id."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return create_local_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(docs):
    return docs.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "a.b"])
    )
