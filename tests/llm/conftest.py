"""Fixtures for a sample corpus with edge cases, and small blocks that simulate a large corpus."""

import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from erario.llm.blocks import BLOCK_BYTES_SETTING
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support import get_sample_dir


@pytest.fixture
def small_blocks(configure) -> None:
    """Reduce the block size so that even a few texts span many blocks."""
    configure(BLOCK_BYTES_SETTING, 2000)


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory) -> str:
    """Copy the smallest sample, adding edge-case documents and pages with only id and text set."""
    sample_dir = get_sample_dir("sf0.001")
    output_dir = tmp_path_factory.mktemp("corpus")
    for name in ("labels", "benchmark"):
        shutil.copy(f"{sample_dir}/{name}.parquet", output_dir)
    for name, id_col, text_col in [
        ("documents", "doc_id", "text"),
        ("pages", "page_id", "html"),
    ]:
        sample_table = pq.read_table(f"{sample_dir}/{name}.parquet")
        edge_case_rows = [
            {id_col: 10**6 + i, text_col: text}
            for i, text in enumerate(2 * EDGE_CASE_TEXTS)
        ]
        combined_table = pa.concat_tables(
            [sample_table, pa.Table.from_pylist(edge_case_rows, sample_table.schema)]
        )
        pq.write_table(combined_table, output_dir / f"{name}.parquet")
    return str(output_dir)
