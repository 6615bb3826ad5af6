import pytest

from loanlens.plans import chat, compliance, extraction
from oracle import assert_same

JOBS = [(compliance, name) for name in ("decision_file_audit", "identity_verification", "fair_lending_review", "breach_notice_list",
                                        "audit_completeness")] + [(chat, "chatbot_deflection"), (extraction, "extractor_output_flattening")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", JOBS)
def test_job_matches_sql(spark, data_dir, module, name, folder):
    root = f"{data_dir}/{folder}"
    assert assert_same(getattr(module, name)(spark, root), root, getattr(module, name.upper() + "_SQL")) > 0
