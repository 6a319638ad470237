"""Build small test corpora. All texts are synthetic."""

import random
import re

import duckdb
import pyarrow as pa
from pyspark.sql.functions import lit

from marketflow.sql_forms import get_sql_form

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
EDGE_CASE_TEXTS = [None, "", " \t\r\n\v\f", "one", "\x00     😀😀 é İß", "x" * 300_000]

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    """anchor blob_id bucket budget class_id digest document domain epoch findings
    identity kept key location missing n_tokens n_words part payload place row score spans start
    text_key toxic words _bits _word a.b""".split()
)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(seed, num_words, vocabulary=5000):
    """Generate a reproducible list of random lowercase words."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "gikmnoprsu")
    return [
        f"w{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(num_words)
    ]


def make_df(spark, rows, schema=SCHEMA, clashing=True):
    """Build a three-partition DataFrame, padding short rows with nulls.

    If `clashing` is true, add extra columns to expose column name collisions in the operators.
    """
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = [lit("extra").alias(name) for name in CLASHING_COLUMNS if clashing]
    return spark.createDataFrame(table).repartition(3).select("*", *extra_columns)


def run_sql_form(data_dir, name):
    """Run the named SQL query on the corpus tables in DuckDB and return its rows."""
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(get_sql_form(name)).to_arrow_table().to_pylist()


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(df):
    assert not re.search("Python|Pandas|MapInArrow|ArrowEval", get_executed_plan(df))
