"""Small test corpora. All texts, addresses and credentials in them are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from pyspark.sql.pandas.types import to_arrow_schema

from myolake.llm.corpus import DOCUMENT_SCHEMA

SYLLABLES = {
    "en": "th er ing wh ou st ly ed the and".split(),
    "fi": "kä lla nen ssa yö ää ki tu ja on".split(),
    "ru": "по ст ов ни ра ть ка ен и на".split(),
}

# Names of the operators' output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    row doc_key text_check copy content fingerprint component_id score lang_pred segments spans kept
    changed no_text verdicts first windows group length offset sequence_id piece ids blob rules
    n_words distance stratum own matches word
""".split()

_FRAGMENTS = [
    [*"aZ9@@..-_+ é"],
    [*"0129.... x", "25", "00", "256"],
    [*"0148 -+().x😀", "4111", "1111", "111 "],
    [
        *"  =:'\"/G\n",
        "token",
        "ApiKey",
        "api_key",
        "SECRET",
        "AKIA",
        "0123ABCD",
        "89abcdef",
    ],
    [
        *"   -_\né",
        "cc",
        "BY",
        "cc by",
        "mit ",
        "Apache ",
        "license",
        "GNU general public ",
    ],
    [*"\n\r#<", *["a ", "b "] * 12],
]


def generate_prose(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate sentences of synthetic words, deterministically for the given arguments."""
    rng = random.Random(f"{lang} {seed}")
    generated_words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ".\n"]) for word in generated_words
    ).strip()


def generate_fuzz_strings(count: int) -> list[str]:
    """Generate random strings from fragments that exercise the operators' patterns."""
    rng = random.Random(0)
    fragment_groups = rng.choices(_FRAGMENTS, k=count)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, 150)))
        for fragments in fragment_groups
    ]


def make_document(
    doc_id: int | None, text: str | None, lang="en", source="web"
) -> dict:
    """Build a row of the `documents` table."""
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


def make_documents(texts: Iterable[str | None]) -> list[dict]:
    """Build one document per text, with sequential IDs starting at 0."""
    return [make_document(*entry) for entry in enumerate(texts)]


def make_edge_case_documents(num_fuzz_docs: int = 600) -> list[dict]:
    """Build documents that cover edge cases.

    Includes nulls in every column, duplicate rows and IDs, and empty, long or unusual texts.
    """
    passage = generate_prose(99, 70)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "Two WORDS",
        "12345 67 !!!",
        "a" * 30_000,
        "7" * 30_000,
        "1-" * 15_000,
        " " * 20_000 + "x",
        "ab cd " * 4000,
        generate_prose(1, 60_000),
        "no\u00a0break \u0085next\u2028line \x1cfile \x00nul \ufeffmark İstanbul \u212aelvin ΣΑΣ",
        "😀 e\u0301 语言模型 <|endoftext|> <|ENDOFTEXT|>. it's O'Neil's, we'll  go!!  \n\n ",
        "😀é a@b.c_d@e.f 1.2.3.4.5 256.1.1.1 010.0.0.00255 +1 (202) 555-0100 +12345",
        "4111 1111 1111 1111, 4111-1111-1111-1112 and 41111111111111110000\n",
        "é TOKEN = 'AbCdEfGhIjKl' token=secret: 0123456789abcdef0 AKIAAKIA0000000000 passwd:short",
        "cc by cc BY-nc; the_MIT license\tApache\nLICENSE, gnu general public licensé mit licenses",
        "same line\nsame line\n\n\n \n \nsame line\r\n" + generate_prose(2, 30),
        f"é{passage}é",
        f"è{passage}©{generate_prose(3, 40)}",
        *(generate_prose(4, 80),) * 2,
    ]
    return [
        *make_documents(texts),
        *(
            make_document(100 + n, generate_prose(n, 60, lang), lang)
            for n, lang in enumerate([*SYLLABLES] * 8)
        ),
        *(
            make_document(-1 - n, text, None)
            for n, text in enumerate(generate_fuzz_strings(num_fuzz_docs))
        ),
        *(make_document(200, generate_prose(5, 90)),) * 3,
        make_document(201, generate_prose(6, 90)),
        make_document(201, generate_prose(7, 90)),
        make_document(None, generate_prose(8, 90)),
        make_document(None, generate_prose(9, 90), None, None),
        make_document(None, None, None, None),
        make_document(-(2**63), generate_prose(10, 50), None, None),
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from rows of the `documents` table."""
    return spark.createDataFrame(_table(rows), DOCUMENT_SCHEMA)


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    """Add a string column for each of `CONFLICTING_COLUMN_NAMES`.

    Also adds two columns whose names require quoting.
    """
    extra_columns = [
        lit(name).alias(name) for name in (*CONFLICTING_COLUMN_NAMES, "with.dot")
    ]
    return docs_df.select(
        "*", *extra_columns, create_map(lit(1), lit(2)).alias("a map")
    )


def write_documents(data_dir: Path, rows: Iterable[dict]) -> str:
    """Write `rows` to `documents.parquet` in `data_dir` and return the directory path."""
    pq.write_table(_table(rows), data_dir / "documents.parquet")
    return str(data_dir)


def read_documents(data_dir: str) -> list[dict]:
    """Read the documents from an input directory."""
    return pq.read_table(f"{data_dir}/documents.parquet").to_pylist()


def read_document_texts(data_dir: str) -> list[tuple[int | None, str]]:
    """Read the ID and text of each document, replacing null text with an empty string."""
    return [(row["doc_id"], row["text"] or "") for row in read_documents(data_dir)]


def _table(rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(DOCUMENT_SCHEMA))
