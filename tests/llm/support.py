"""Test corpora and helpers. All words, languages and addresses are synthetic."""

import random
import re
import string
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string"
SYLLABLES = {
    "north": "sk ra th un dor gri vik hel ør".split(),
    "south": "la mi no ta ca rio be ss ñe".split(),
    "east": "жи ка ло ст ве ны ша".split(),
}
# Null and empty texts, texts without words or letters, null IDs, duplicate rows and a duplicate ID.
EDGE_CASE_DOCUMENTS = [
    (900, None),
    (901, ""),
    (902, " \t\n\x0b\x0c\r"),
    (903, "12 345 ... !!"),
    (904, "ÉCOLE İstanbul \u212a ΟΔΟΣ a\u00a0b 🙂 nul\0byte"),
    (None, "lami nota cario"),
    (None, "thun dorgri vikhel skra"),
    (905, "Twice The Same Row"),
    (905, "Twice The Same Row"),
    (905, "the same id with other words"),
]
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = """row key value id size count score label draw guess found stem host path rule verdict
    words hashes at copy copies target fingerprint notices n_hit lang_pred _salt _key0""".split()


def generate_prose(seed, num_words, language="north"):
    """Generate random sentences in a synthetic language."""
    rng, sentences = random.Random(seed), []
    while num_words:
        length = min(num_words, rng.randint(5, 12))
        word_syllables = [
            rng.choices(SYLLABLES[language], k=rng.randint(1, 4)) for _ in range(length)
        ]
        sentences.append(" ".join(map("".join, word_syllables)).capitalize() + ".")
        num_words -= length
    return " ".join(sentences)


def ascii_lower(text):
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def whitespace_tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def write_rows(folder, name, rows, schema):
    """Write rows to a two-file Parquet table and return its path."""
    schema, path = to_arrow_schema(StructType.fromDDL(schema)), Path(
        folder, f"{name}.parquet"
    )
    path.mkdir(parents=True)
    for part in range(2):
        records = [dict(zip(schema.names, row, strict=True)) for row in rows[part::2]]
        pq.write_table(pa.Table.from_pylist(records, schema), path / f"{part}.parquet")
    return str(path)


def with_conflicting_columns(df):
    """Add columns whose names collide with those used by the operators."""
    names = [name for name in [*CONFLICTING_COLUMNS, "a.b c"] if name not in df.columns]
    return df.withColumns({name: lit("own") for name in names})


def preserves_conflicting_columns(df, *excluded):
    """Return whether the conflicting columns, other than ``excluded``, are present and unchanged."""
    names = [name for name in [*CONFLICTING_COLUMNS, "`a.b c`"] if name not in excluded]
    return df.select(*names).distinct().collect() == [("own",) * len(names)]


def brute_force_components(nodes, has_edge):
    """Map each node to its connected component by comparing all pairs."""
    components = []
    for node in nodes:
        adjacent = [
            component
            for component in components
            if any(has_edge(node, other) for other in component)
        ]
        components = [
            component for component in components if component not in adjacent
        ] + [{node}.union(*adjacent)]
    return {node: component for component in components for node in component}
