"""Synthetic documents for the corpus tests."""

import random
import string

from pyspark.sql import functions as F

from tests.support import make_dataframe

# Names that the operators use for their intermediate columns.
CLASHING_NAMES = "id key row size bytes words start count group digest variant text_hash copies score".split()


def random_text(seed, num_words):
    """Generate a text of random words. Texts from different seeds share no long substring."""
    rng = random.Random(seed)
    letters = string.ascii_lowercase
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(num_words)
    )


def with_clashing_columns(df):
    """Add columns with clashing names that an operator must neither read nor modify."""
    names = [name for name in (*CLASHING_NAMES, "odd.name") if name not in df.columns]
    return df.withColumns({name: F.lit(f"extra {name}") for name in names})


def make_documents(spark, rows, schema="doc_id long, text string"):
    """Create a documents DataFrame with at most three partitions and extra clashing columns."""
    return with_clashing_columns(make_dataframe(spark, schema, rows).coalesce(3))
