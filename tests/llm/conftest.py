import duckdb
import pyarrow as pa
import pytest

from tests.llm.support import EDGE_CASE_ROWS, register_tables


@pytest.fixture
def docs(spark):
    """Return a factory that builds a multi-partition DataFrame from ``(doc_id, text)`` pairs."""

    def create_docs_df(rows, **constant_cols):
        ids = pa.array([row[0] for row in rows], pa.int64())
        texts = [row[1] for row in rows]
        columns = {"doc_id": ids, "text": pa.array(texts, pa.string())}
        columns |= {
            name: pa.array([value] * len(rows), pa.string())
            for name, value in constant_cols.items()
        }
        return spark.createDataFrame(pa.table(columns)).repartition(3)

    return create_docs_df


@pytest.fixture
def odd_docs(docs):
    """Return ``EDGE_CASE_ROWS`` with null columns that collide with output and internal names."""
    internal_cols = (
        "key hash node position count start spans found tokens score kept Toxicity a.b"
    )
    output_cols = "token_ids decoded secrets quality_score removed_spans n_hit verdict"
    return docs(
        EDGE_CASE_ROWS, **dict.fromkeys(f"{internal_cols} {output_cols}".split())
    )


@pytest.fixture(scope="session")
def sample_dir(sample_data):
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def sample_db(sample_dir):
    return register_tables(duckdb.connect(), sample_dir)


@pytest.fixture(scope="session")
def sample_texts(sample_db):
    return sample_db.sql(
        "SELECT doc_id, text FROM documents ORDER BY doc_id"
    ).fetchall()
