"""Test that history features need one shuffle for non-skewed cards and that the hot key path gives the same results."""

from tests.support import (
    after,
    export,
    date_time_fields,
    get_query_plan,
    collect_sorted_rows,
)
from tillstream.models.features import point_in_time_features
from tillstream.operators.skew import HOT_KEY_ROWS_CONF
from tillstream.session import temporary_setting


def test_joins_only_merchant_history_and_matches_hot_key_path(spark):
    txns = [
        date_time_fields(after(hours=n // 2 * 12))
        | {"card": str(n % 5 // 4), "merchant_name": ["A", "B", ""][n % 3]}
        for n in range(150)
    ]
    features_df = point_in_time_features(export(spark, txns))
    assert get_query_plan(features_df).count("Join type") == 1
    with temporary_setting(spark, HOT_KEY_ROWS_CONF, 50):
        assert collect_sorted_rows(
            point_in_time_features(export(spark, txns)), *features_df.columns
        ) == collect_sorted_rows(features_df)
