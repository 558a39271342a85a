"""Small synthetic corpora for tests."""

import random
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.helpers import make_df

# Column names that collide with the operators' internal or output columns.
COLLIDING_COLUMNS = """_key _value _record _document _host _best _matches key value count anchor weight fingerprint document
    parts others start length kept score n_lines n_words matches verdict""".split()

SYLLABLES = {
    "en": "th er ing the ou wh".split(),
    "de": "sch ung ei ü keit pf".split(),
    "fr": "eau é que oi ç è".split(),
}


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty and very long texts, duplicate rows, and null, duplicate or boundary IDs."""
    duplicate_row = (905, f"{generate_text(905, 40)}\n{generate_text(906, 5)}")
    return [
        *[
            (900, None),
            (901, ""),
            (902, " \t\n\r\n"),
            (903, generate_text(903, 30_000)),
            (904, "x" * 5_000),
        ],
        *[
            duplicate_row,
            duplicate_row,
            (907, generate_text(907, 30)),
            (907, generate_text(908, 30)),
        ],
        *[(None, generate_text(909, 30)), (None, duplicate_row[1]), (None, None)],
        *[(-(2**63), "Ünï\0cödé 😀 中文\xa0İ K " * 20), (2**63 - 1, "12 + 34")],
    ]


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("mine").alias(name) for name in (*COLLIDING_COLUMNS, "odd.name"))
    )


def documents(spark, rows: list[tuple]) -> DataFrame:
    return with_colliding_columns(make_df(spark, rows, "doc_id BIGINT, text STRING"))


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def assert_other_columns_preserved(result_df: DataFrame, *replaced_cols: str) -> None:
    dtypes = dict(result_df.dtypes)
    assert len(dtypes) == len(result_df.columns)
    assert all(
        dtypes[name] == "string"
        for name in (*COLLIDING_COLUMNS, "odd.name")
        if name not in replaced_cols
    )
    assert {name for name in dtypes if name.startswith("_")} <= set(COLLIDING_COLUMNS)
