import pytest

from lendlake import jobs
from lendlake.session import WEBHOOK_SECRET_SETTING, get_secret
from lendlake.sources.lake import Lake

REDACTION_SETTING = "spark.sql.redaction.string.regex"


def test_query_plans_redact_signing_key_and_user_configured_pattern(
    lake, settings, capsys
):
    # Dummy secret for testing only.
    settings(
        {WEBHOOK_SECRET_SETTING: "made-up-secret", REDACTION_SETTING: "aml_event_id"}
    )
    jobs.aml_delivery_sla(lake.spark, lake.input_dir).explain(extended=True)
    plans = capsys.readouterr().out
    assert "sha2" in plans
    assert "aml_event_id" not in plans
    for pad in (0x36, 0x5C):
        assert (
            bytes(byte ^ pad for byte in b"made-up-secret").hex() not in plans.lower()
        )


def test_secrets_have_no_default(spark, monkeypatch):
    with pytest.raises(RuntimeError, match="LENDLAKE_OTHER_SECRET"):
        get_secret(spark, "spark.lendlake.other.secret")
    monkeypatch.setenv("LENDLAKE_OTHER_SECRET", "made up")
    assert get_secret(spark, "spark.lendlake.other.secret") == "made up"


def test_user_spark_config_is_not_overridden(lake, settings):
    settings({"spark.sql.codegen.hugeMethodLimit": "12345"})
    Lake(lake.spark, lake.input_dir)
    assert lake.spark.conf.get("spark.sql.codegen.hugeMethodLimit") == "12345"
