"""Sample documents for the tests. All texts are synthetic, including the deliberate edge cases."""

from collections.abc import Hashable, Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

LONG_TEXT = " ".join(f"wörd{number % 5003}" for number in range(150_000))

# Null, empty and very long texts, duplicate rows, a duplicate id, and null ids.
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\n"),
    (-4, LONG_TEXT),
    (-5, "said twice"),
    (-5, "said twice"),
    (-5, "said otherwise 😀"),
    (None, "said twice"),
    (None, "nobody's text"),
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key row place group chunk data n_bytes fingerprint node component term value total kept "
    "label score perplexity n_tokens token_ids cluster piece shard spans part step message"
).split()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text`` with up to two partitions."""
    return make_df(spark, "doc_id bigint, text string", rows).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add extra columns to ``df`` to check that operators handle column name collisions."""
    extra_columns = (
        lit("extra").alias(name)
        for name in (*CONFLICTING_COLUMNS, "a.b")
        if name not in df.columns
    )
    return df.select("*", *extra_columns)


def generate_text(
    rng: Random, words: int = 60, syllables: str = "an ber co da el fin gu ha"
) -> str:
    """Generate synthetic text from random combinations of syllables."""
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(2, 4))) for _ in range(words)
    )


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return components
