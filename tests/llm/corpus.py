"""A small test corpus with edge-case rows. All texts, addresses and chat turns are synthetic."""

import math
import os
import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from recordloom.llm.tables import CORPUS_SCHEMAS
from recordloom.llm.words import WORD_PATTERN
from recordloom.sources.tables import table_path
from tests.support.tables import frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two  words",
    "two words ",
    "\n\nleading and trailing\n\n  ",
    "a\u00a0 b\u00a0  c \u2003d\u3000 e \u0085 f\x1c g",
    "nul\0inside \0",
    "it's they'RE  's 'll'd ''s",
    "ΟΔΟΣ Σίσυφος İstanbul straße ǅ e\u0301 \u0301x \u212a",
    "汉字没有空格。😀👩\u200d👩\u200d👧 ١٢٣ ½ 12345.67",
    "end<|endoftext|>start  <|endoftext|> <|startoftext|>x <|ENDOFTEXT|> <|endof",
    "a" * 1001 + " " + "ab" * 300 + "!" * 77 + " " * 50 + "z",
    "#*$%&|<> symbols\r\n#*$%&|<> symbols\r\n \n \n",
]

# Constructed so that their fast hashes collide.
COLLIDING_WORDS = ["misunderstanding", "kpobbclzzym]y0~<"]

_SYLLABLES = "ba ko mi ru te sa lo ne di fu ga ve é ü th on".split()
_COMMON_WORDS = "the of and to in is".split()


def words_of(text):
    return re.findall(WORD_PATTERN, text or "")


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def generate_prose(rng, length):
    """Return a list of synthetic words mixed with common stop words."""
    return [
        rng.choice(_COMMON_WORDS) if rng.random() < 0.3 else _random_word(rng)
        for _ in range(length)
    ]


def edited(rng, words, num_edits):
    """Return a copy of ``words`` with ``num_edits`` random substitutions, deletions or insertions."""
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + 1] = rng.choice(
            [[], [_random_word(rng)], [words[position], _random_word(rng)]]
        )
    return words


def generate_junk(rng, length):
    """Return low-quality text as a list of words: repetitive, symbol-heavy or all caps."""
    repeated = generate_prose(rng, 3)
    words = generate_prose(rng, length)
    variants = [
        sorted(repeated * (length // 3)),
        [f"{w}###" for w in words],
        [f"{w.upper()}!!" for w in words],
    ]
    return rng.choice(variants)


def documents(texts):
    """Build a documents DataFrame from strings or word lists, with sequential IDs starting at 0."""
    rows = [
        (doc_id, " ".join(text) if isinstance(text, list) else text)
        for doc_id, text in enumerate(texts)
    ]
    return frame("doc_id bigint, text string", rows)


def with_clashing_columns(df):
    """Add columns whose names collide with the operators' internal columns."""
    names = """block node words score kept document row origin epoch position content label n_tokens count host
        payload segment size start signature component_id blocks last _slice"""
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in [*names.split(), "odd.name"])
    )


def generate_edge_case_vectors(rng):
    """Generate embedding rows with varied norms, including ties, duplicates, zero vectors and invalid values."""
    vectors = [
        [rng.randint(-8, 8) / rng.choice([8, 8, 32]) for _ in range(6)]
        for _ in range(500)
    ]
    vectors += [vectors[100]] * 200 + [[0.0] * 6] * 9 + [None]
    vectors += [
        [*vectors[0][:5], invalid] for invalid in (None, math.nan, math.inf, -math.inf)
    ]
    return [
        {"vec_id": i, "embedding": v, "label": rng.choice([*[0, 1, 2] * 9, None])}
        for i, v in enumerate(vectors)
    ]


def generate_edge_case_tables(seed):
    rng = random.Random(seed)
    items = [generate_prose(rng, rng.randint(20, 50)) for _ in range(8)]
    boilerplate = generate_prose(rng, 60)
    originals = [generate_prose(rng, rng.randint(60, 300)) for _ in range(120)]
    high_quality = [
        *originals,
        *(
            edited(rng, original, num_edits)
            for original in originals[:6]
            for num_edits in (0, 1, 2, 4, 8)
        ),
        *(generate_prose(rng, 80) + boilerplate for _ in range(5)),
        *(
            generate_prose(rng, 40) + edited(rng, item, 2) + generate_prose(rng, 40)
            for item in items[:4]
        ),
        *(
            [*generate_prose(rng, length), "\nPage", str(length), *boilerplate, "\n"]
            for length in range(5, 150, 5)
        ),
    ]
    low_quality = [generate_junk(rng, rng.randint(60, 200)) for _ in range(60)]
    texts = [*map(" ".join, high_quality + low_quality), *EDGE_CASE_TEXTS]
    ids = rng.sample(range(-50, 2**40, 2**20 + 7), len(texts))
    sources = [
        rng.choice(["big", "big", "big", "big", "big", "small", "tiny", None])
        for _ in texts
    ]
    quality_labels = [1] * len(high_quality) + [0] * len(low_quality) + [None]
    return {
        "documents": [
            {"doc_id": i, "text": t, "source": s}
            for i, t, s in zip(ids, texts, sources)
        ],
        "labels": [
            {"doc_id": doc_id, "quality": quality}
            for doc_id, quality in zip(ids, quality_labels)
        ],
        "benchmark": [
            {"item_id": i, "text": text}
            for i, text in enumerate([*map(" ".join, items), None, ""])
        ],
        "pages": [
            {
                "page_id": i,
                "url": rng.choice(EDGE_CASE_TEXTS),
                "html": rng.choice(texts[-30:]),
            }
            for i in ids[:80]
        ],
        "conversations": [
            {
                "conv_id": i % 4,
                "turn": i,
                "role": ["user", "assistant"][i // 4 % 2],
                "text": text,
            }
            for i, text in enumerate(EDGE_CASE_TEXTS)
        ],
        "embeddings": generate_edge_case_vectors(rng),
    }


def write_corpus(folder, **tables):
    """Write every corpus table to ``folder``. Rows may omit columns, and tables not provided are written empty."""
    for name, ddl in CORPUS_SCHEMAS.items():
        table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(StructType.fromDDL(ddl))
        )
        pq.write_table(table, table_path(folder, name))
    return str(folder)


def run_corpus_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for name in CORPUS_SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def list_stored_files(folder, suffix):
    return sorted(Path(folder, "files").rglob(f"*{suffix}"))


def _random_word(rng):
    return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
