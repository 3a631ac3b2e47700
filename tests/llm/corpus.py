"""Small synthetic text corpora for tests."""

import re
from random import Random

import pyarrow as pa

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row row_key node number score leaks dropped n_lines digest trains address stays kept first record".split()


def generate_prose(seed, num_words=60):
    """Generate sentences of random pseudo-words. Texts from different seeds share almost no phrases."""
    rng = Random(seed)
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo zu".split()

    def generate_word():
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "to", "in"])
        return "".join(rng.choices(syllables, k=rng.randint(2, 4))) + rng.choice(
            [""] * 9 + [".", ","]
        )

    return " ".join(generate_word() for _ in range(num_words)).capitalize()


def edited(text, seed, num_edits):
    """Return the text with `num_edits` randomly chosen words replaced by new ones."""
    rng, words = Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def table(spark, rows, clashing=False, **columns):
    """Create a three-partition DataFrame with the given columns (`doc_id` and `text` by default)."""
    schema = pa.schema(columns or {"doc_id": pa.int64(), "text": pa.string()})
    data = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    for name in CONFLICTING_COLUMN_NAMES if clashing else ():
        data = data.append_column(name, pa.array([name] * len(data), pa.string()))
    return spark.createDataFrame(data).repartition(3)


def make_edge_case_rows():
    """Return rows with nulls, empty and very long texts, unusual characters, duplicate IDs and exact duplicates."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\r\n"),
        (None, generate_prose("no id")),
        (None, None),
        (4, generate_prose("twice")),
        (4, generate_prose("twice")),
        (5, generate_prose("one text")),
        (5, generate_prose("another text")),
        (-(2**63), "\0\x01 É é\xa0ß İ 中文 😀 x\x85"),
        (2**63 - 1, "word"),
        (6, "a" * 200_000),
        (7, "\n".join(generate_prose(seed, 40) for seed in range(5_000))),
    ]
