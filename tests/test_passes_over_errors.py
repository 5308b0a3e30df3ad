"""Reports that take several passes write what they read again as compressed tables."""

from tractlens.plans import distributions, evaluation
from tractlens.plans.workspace import Workspace
from tractlens.sources.stages import stage_dir, stage_versions


def test_errors_are_grouped_by_location_once_for_all_quantiles(spark, odd):
    profile = distributions.error_profile(spark, odd)
    plan = profile._jdf.queryExecution().executedPlan().toString()
    assert "error_views" in plan and "hashpartitioning(band" not in plan
    semi = [line for line in plan.splitlines() if "LeftSemi" in line]
    assert semi and all("BroadcastHashJoin" in line for line in semi)  # the few groups go to the errors


def test_report_keeps_no_uncompressed_copy_of_the_comparison(spark, odd):
    def stored():
        return {name: len(stage_versions(spark, f"{stage_dir(spark)}/report_{name}"))
                for name in ("locations", "singles", "matches", "ratings")}

    before = stored()
    evaluation.report_figures(Workspace(spark, odd))
    assert stored() == {name: n + 1 for name, n in before.items()}
