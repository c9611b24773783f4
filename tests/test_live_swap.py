from classmill.plans.serving_sql import SCORE_REQUESTS
from classmill.plans.streams import serve_with_live_model_swap
from classmill.streaming import serving
from tests.sql_support import table_to_rows, run_sql

POST_ROLLOUT_SQL = f"""
WITH model_services AS (
    SELECT service_name, (
        SELECT model_id FROM model_versions WHERE prefix = served.prefix
        ORDER BY published_at DESC, model_id DESC LIMIT 1
    ) AS model_id
    FROM main.model_services JOIN model_versions served USING (model_id)
)
SELECT * FROM ({SCORE_REQUESTS})"""


def test_live_swap_scores_each_request_once_using_active_routes(
    spark, data_dir, tmp_path
):
    before_swap = {
        row[0]: row for row in table_to_rows(run_sql(data_dir, SCORE_REQUESTS))
    }
    after_swap = {
        row[0]: row for row in table_to_rows(run_sql(data_dir, POST_ROLLOUT_SQL))
    }
    responses_df = serve_with_live_model_swap(spark, data_dir, str(tmp_path))
    assert before_swap != after_swap
    assert sorted(row.request_id for row in responses_df.collect()) == sorted(
        before_swap
    )
    for load_no, expected in ((1, before_swap), (2, after_swap)):
        stored_df = (
            serving.response_table(spark, str(tmp_path))
            .read()
            .filter(f"load_no = {load_no}")
        )
        batch = stored_df.select(
            "request_id", "service_name", "response", "error"
        ).collect()
        assert batch and batch == [expected[row.request_id] for row in batch]
