from lendlake import jobs
from lendlake.plans.identity.keys import UNIDENTIFIED_RECORDS
from lendlake.plans.identity.merges import MERGE_LOG
from tests.support import rows as r
from tests.support.compare import by, select_columns

CONTACT = {"phone": "+1", "email": "a@b.example"}


def test_observations_are_inserted_once_and_unidentified_records_quarantined(
    lake, run, stored
):
    r.write_tables(
        lake.input_dir,
        bronze_objects=[r.screening("e1", "Ann"), r.screening("e2", " ")],
    )
    run(jobs.identity_observations_build)
    r.write_tables(
        lake.input_dir,
        bronze_objects=[
            r.screening("e1", "Bo", when="2025-01-01"),
            r.screening("e3", "Cy"),
        ],
    )
    observations = by("source_record_id", run(jobs.identity_observations_build))
    assert {key: row["full_name_norm"] for key, row in observations.items()} == {
        "e1": "ann",
        "e3": "cy",
    }
    assert select_columns(stored(UNIDENTIFIED_RECORDS), "source_record_id") == [
        {"source_record_id": "e2"}
    ]


def test_rerun_returns_merge_proposal_without_duplicating_log_entry(lake, run, stored):
    r.write_tables(
        lake.input_dir,
        known_customers=[
            r.customer("old", emirates_id="one"),
            r.customer("new", "2025-01-01", internal_uuid="u"),
        ],
        identity_observations=[r.observation(1, emirates_id="one", internal_uuid="U")],
    )
    customer_pair = {"from_customer_key": "new", "to_customer_key": "old"}
    proposal = customer_pair | {
        "observations": 1,
        "signals": ["emirates_id", "internal_uuid"],
    }
    for _ in range(2):
        assert run(jobs.customer_merge_proposals) == stored(MERGE_LOG) == [proposal]
