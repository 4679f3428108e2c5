"""Check that rerunning a job on the same lake ingests new files and matches a single full load."""

import shutil
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_rows, to_row_tuples
from tidemill.plans import messages, shop
from tidemill.sources.dataset import SCHEMAS
from tidemill.sources.lake import Lake

INCREMENTAL_INPUTS = {
    messages.decode_error_split: ("topic_messages", "msg_offset"),
    messages.publish_change_topics: ("change_events", "change_seq"),
    shop.place_orders: ("cart_lines", "cart_id"),
}


@pytest.mark.parametrize("job", INCREMENTAL_INPUTS, ids=lambda job: job.__name__)
def test_incremental_runs_match_full_load(spark, data_root, inbox, lake, job):
    sample_dir, (incremental_table, sort_col) = (
        data_root / "sf0.001",
        INCREMENTAL_INPUTS[job],
    )
    Path(inbox.path(incremental_table)).mkdir(parents=True)
    for name in SCHEMAS.keys() - {incremental_table}:
        shutil.copy(sample_dir / f"{name}.parquet", inbox.folder)
    rows = pq.read_table(sample_dir / f"{incremental_table}.parquet").sort_by(sort_col)
    in_first_batch = pc.field(sort_col) < rows[sort_col][len(rows) // 2]
    for batch_index, batch_filter in enumerate([in_first_batch, ~in_first_batch]):
        pq.write_table(
            rows.filter(batch_filter),
            f"{inbox.path(incremental_table)}/{batch_index}.parquet",
        )
        result_df = job(spark, inbox.folder, lake.root)

    full_load_lake = Lake(spark)
    assert_rows(
        result_df, to_row_tuples(job(spark, str(sample_dir), full_load_lake.root))
    )
    for name in full_load_lake.table_names():
        assert_rows(
            lake.read(name).drop("run_no"),
            to_row_tuples(full_load_lake.read(name).drop("run_no")),
        )
