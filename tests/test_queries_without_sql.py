"""Check catalog queries with no SQL equivalent against brute-force results, error bounds and held-out accuracy."""

import math
import re
from collections import Counter, defaultdict

import pytest

from clickloom.operators.models.features import INCOME_FEATURES
from clickloom.operators.models.tree import fit_tree
from clickloom.plans.catalog import discover_queries
from clickloom.plans.shared_sql import (
    CHANGED_STORE_CTE,
    DEGREES_CTE,
    FLAT_FACTS_CTE,
    LINK_CTES,
    STAGE_ROWS_CTE,
    build_link_ctes,
)
from clickloom.plans.warehouse import TRAINING_ROWS_SQL
from clickloom.session import create_local_df
from tests import brute_force
from tests.support import assert_rows

query = pytest.mark.query


def read_graph(run_sql, ctes):
    pages = [
        page for (page,) in run_sql(f"WITH {ctes} SELECT page_id FROM site_pages").rows
    ]
    return pages, run_sql(f"WITH {ctes} SELECT src, dst FROM links").rows


@pytest.fixture(scope="module")
def site(run_sql):
    return read_graph(run_sql, LINK_CTES)


@pytest.fixture(scope="module")
def training(run_sql):
    columns, rows = run_sql(TRAINING_ROWS_SQL)
    return [dict(zip(columns, row)) for row in rows]


def fit_verified_rules(spark, rows):
    """Fit an income tree on the rows, assert that every split is optimal, and return its rules."""
    base_schema = "client_ip string, country string, gender string, age int, is_banned boolean, time_of_day string"
    values = [[row[name] for name in (*INCOME_FEATURES, "income")] for row in rows]
    train_df = create_local_df(
        spark, values, f"{base_schema}, requested_file string, income string"
    )
    rules = fit_tree(train_df, INCOME_FEATURES, "income").rules().drop("tree").collect()
    brute_force.assert_optimal_splits(rules, rows, INCOME_FEATURES, "income")
    return rules


@pytest.fixture(scope="module")
def latest_fifth(spark, training):
    """Return the rules of a tree fitted on the earliest 80% of rows, and the latest 20% as a holdout set."""
    sorted_rows = sorted(training, key=lambda row: (row["request_time"], row["id"]))
    train_size = len(training) * 4 // 5
    return fit_verified_rules(spark, sorted_rows[:train_size]), sorted_rows[train_size:]


def majority_share(labels):
    return max(Counter(labels).values()) / len(labels)


def majority_label(labels):
    return min(Counter(labels).items(), key=lambda entry: (-entry[1], entry[0]))[0]


def assert_rank_within_tolerance(value, sorted_values, expected_rank, tolerance):
    min_rank = sorted_values.index(value) + 1
    max_rank = len(sorted_values) - sorted_values[::-1].index(value)
    assert min_rank - tolerance <= expected_rank <= max_rank + tolerance


@query("generate_link_corpus")
def test_generated_links_are_uniformly_distributed(result, sample):
    num_pages = len(sample["site_objects"])
    assert sorted(row.page_id for row in result.rows) == list(range(num_pages))
    targets = []
    for row in result.rows:
        page_targets = [
            int(target) for target in re.findall(r'<a HREF="(\d+)\.html">', row.html)
        ]
        assert (
            len(page_targets) == row.html.lower().count("href") == row.link_count < 250
        )
        assert row.file_name == f"{row.page_id}.html"
        targets += page_targets
    assert set(targets) == set(range(num_pages))
    assert abs(len(targets) / num_pages - 124.5) <= 360 / math.sqrt(num_pages)
    assert abs(
        sum(targets) / len(targets) - (num_pages - 1) / 2
    ) <= 1.5 * num_pages / math.sqrt(len(targets))


@query("link_islands")
def test_weakly_connected_components_match_brute_force(result, site):
    assert_rows(result.rows, brute_force.connected_components(*site))


@query("rank_traps")
def test_strongly_connected_components_match_brute_force(result, site):
    assert_rows(result.rows, brute_force.find_rank_traps(*site))


@query("approx_page_reach")
def test_approx_reach_is_within_tolerance(result, site):
    pages, links = site
    exact = {
        page: sum(
            hops <= 3 for hops in brute_force.shortest_distances(page, links).values()
        )
        for page in pages
    }
    assert dict(result.rows) == pytest.approx(exact, rel=0.1)


@query("pagerank_converged")
def test_converged_pagerank_matches_exact_solution(result, site):
    assert dict(result.rows) == pytest.approx(
        brute_force.solve_pagerank(*site), rel=1e-3
    )


@query("pagerank_after_refresh")
def test_pagerank_before_and_after_changes(result, site, run_sql):
    updated_graph = read_graph(
        run_sql, f"{CHANGED_STORE_CTE}, {build_link_ctes('changed_store')}"
    )
    for column, graph in (("rank_before", site), ("rank_after", updated_graph)):
        ranks = {
            row.page_id: row[column] for row in result.rows if row[column] is not None
        }
        assert ranks == pytest.approx(brute_force.solve_pagerank(*graph), rel=1e-3)


@query("pagerank_by_traffic")
def test_pagerank_weighted_by_views(result, site, run_sql):
    views = dict(
        run_sql(
            f"""WITH {LINK_CTES} SELECT page_id, count(id) FROM site_pages
            LEFT JOIN request_logs ON requested_file = object_name AND status_code = 200 GROUP BY page_id"""
        ).rows
    )
    exact = brute_force.solve_pagerank(
        *site, {page: count + 1 for page, count in views.items()}
    )
    assert {row.page_id: row.view_count for row in result.rows} == views
    assert {row.page_id: row.pagerank for row in result.rows} == pytest.approx(
        exact, rel=1e-3
    )


@query("approx_degree_quintiles")
def test_approx_degree_quintiles_are_within_tolerance(result, run_sql):
    sql = f"WITH {LINK_CTES}, {DEGREES_CTE} SELECT direction, list(degree ORDER BY degree) FROM directed_degrees GROUP BY 1"
    degrees = dict(run_sql(sql).rows)
    assert len({row[:2] for row in result.rows}) == 8
    for direction, quintile, num_pages, degree in result.rows:
        assert num_pages == len(degrees[direction])
        assert_rank_within_tolerance(
            degree, degrees[direction], num_pages * quintile / 5, 0.005 * num_pages + 1
        )


@query("approx_stage_percentiles")
def test_approx_stage_percentiles_are_within_tolerance(result, run_sql):
    sql = f"""WITH {STAGE_ROWS_CTE} SELECT finished_at::DATE, stage, list(seconds ORDER BY seconds) FILTER (seconds >= 0)
              FROM stage_rows GROUP BY ALL"""
    exact = {(date, stage): values or [] for date, stage, values in run_sql(sql).rows}
    assert {row[:2]: row.timed for row in result.rows} == {
        key: len(values) for key, values in exact.items()
    }
    for row in result.rows:
        for percent in (50, 90, 99):
            assert_rank_within_tolerance(
                row[f"p{percent}"],
                exact[row[:2]],
                row.timed * percent / 100,
                0.002 * row.timed + 1,
            )


@query("approx_distinct_clients")
def test_approx_distinct_clients_are_within_tolerance(result, run_sql):
    sql = """SELECT grain, date_trunc(grain, request_time)::DATE, lower(coalesce(country, '')),
                    count(*), count(DISTINCT nullif(client_ip, ''))
             FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM request_logs) GROUP BY ALL"""
    exact = {row[:4]: row[4] for row in run_sql(sql).rows}
    assert {row[:4]: row.client_count for row in result.rows} == pytest.approx(
        exact, rel=0.05
    )


@query("approx_heavy_hitters")
def test_approx_heavy_hitters_are_within_error_bounds(result, sample):
    logs = sample["request_logs"]
    total = len(sample["request_logs"])
    exact = Counter(
        (name, row[name])
        for row in logs
        for name in ("client_ip", "requested_file")
        if row[name]
    )
    assert {key for key, count in exact.items() if count >= total / 1000} <= {
        row[:2] for row in result.rows
    }
    for row in result.rows:
        assert row.total_requests == total
        assert exact[row[:2]] >= total / 2000 >= abs(row.requests - exact[row[:2]])


@query("stratified_split")
def test_split_holds_out_20_percent_for_each_target(result, training):
    for target in ("country", "income"):
        rows = [row for row in result.rows if row.label_column == target]
        assert sorted((row.id, row.label) for row in rows) == sorted(
            (row["id"], row[target]) for row in training
        )
        assert sum(row.is_test for row in rows) == math.ceil(len(training) / 5)


@query("country_predictions")
def test_country_predictions_use_only_training_rows(result, training):
    labels_by_ip = defaultdict(list)
    for row in result.rows:
        if not row.is_test:
            labels_by_ip[row.client_ip].append(row.actual_country)
    train_labels = [
        country for countries in labels_by_ip.values() for country in countries
    ]
    assert (len(result.rows), len(train_labels)) == (
        len(training),
        len(training) * 4 // 5,
    )
    for row in result.rows:
        assert row.predicted_country == (
            majority_label(labels_by_ip.get(row.client_ip, train_labels))
            if row.is_test
            else None
        )


@query("income_predictions")
def test_income_predictions_beat_majority_class_baseline(result, training):
    test_rows = [row for row in result.rows if row.is_test]
    assert sorted(row[:2] for row in result.rows) == sorted(
        (row["id"], row["income"]) for row in training
    )
    assert len(test_rows) == math.ceil(len(training) / 5)
    assert all(row.is_test == (row.predicted_income is not None) for row in result.rows)
    accuracy = sum(
        row.actual_income == row.predicted_income for row in test_rows
    ) / len(test_rows)
    assert accuracy >= majority_share([row["income"] for row in training]) + 0.2


@query("income_predictions")
def test_income_predictions_match_reference_tree(spark, result, training):
    predicted = {row.id: row.predicted_income for row in result.rows if row.is_test}
    rules = fit_verified_rules(
        spark, [row for row in training if row["id"] not in predicted]
    )
    assert predicted == {
        row["id"]: brute_force.predict_from_rules(rules, row)
        for row in training
        if row["id"] in predicted
    }


@query("visitor_models_job")
def test_both_models_meet_accuracy_thresholds(result, training):
    country, income = result.rows
    for row, name in ((country, "country"), (income, "income")):
        assert row[:3] == (name, len(training), math.ceil(len(training) / 5))
        assert row.accuracy == row.correct_rows / row.test_rows
    assert country.accuracy > 0.9
    assert income.accuracy >= majority_share([row["income"] for row in training]) + 0.2


@query("income_tree_rules")
def test_exported_tree_has_optimal_splits(result, training):
    brute_force.assert_optimal_splits(result.rows, training, INCOME_FEATURES, "income")


@query("income_unseen_clients")
def test_folds_are_grouped_by_client_ip(result, training):
    assert sorted(row.id for row in result.rows) == sorted(
        row["id"] for row in training
    )
    fold_assignments = {(row.client_ip, row.fold) for row in result.rows}
    fold_sizes = Counter(fold for _, fold in fold_assignments)
    assert len(fold_assignments) == len({row["client_ip"] for row in training})
    assert (
        sorted(fold_sizes) == [0, 1, 2, 3, 4]
        and max(fold_sizes.values()) - min(fold_sizes.values()) <= 1
    )
    for fold in fold_sizes:
        train_labels = {row.actual_income for row in result.rows if row.fold != fold}
        assert {
            row.predicted_income for row in result.rows if row.fold == fold
        } <= train_labels


@query("income_unseen_clients")
@pytest.mark.parametrize("fold", [0, 4])
def test_out_of_fold_predictions_match_reference_tree(spark, result, training, fold):
    predicted = {
        row.id: row.predicted_income for row in result.rows if row.fold == fold
    }
    rules = fit_verified_rules(
        spark, [row for row in training if row["id"] not in predicted]
    )
    assert predicted == {
        row["id"]: brute_force.predict_from_rules(rules, row)
        for row in training
        if row["id"] in predicted
    }


@query("income_depth_search")
def test_depth_search_scores_match_reference_tree_at_each_depth(
    result, training, latest_fifth
):
    rules, holdout = latest_fifth
    scores = {
        depth: sum(
            brute_force.predict_from_rules(rules, row, depth) == row["income"]
            for row in holdout
        )
        / len(holdout)
        for depth in (2, 5, 10, 20)
    }
    split_sizes = (len(training) - len(holdout), len(holdout))
    best_depth = max(scores, key=scores.get)
    assert_rows(
        result.rows,
        [
            (depth, *split_sizes, score, depth == best_depth)
            for depth, score in scores.items()
        ],
    )


@query("income_class_report")
def test_classification_report_matches_reference_tree(result, training, latest_fifth):
    rules, holdout = latest_fifth
    pairs = [
        (row["income"], brute_force.predict_from_rules(rules, row)) for row in holdout
    ]
    actual, predicted = (Counter(labels) for labels in zip(*pairs))
    expected = []
    for income in {row["income"] for row in training}:
        true_positives = pairs.count((income, income))
        precision_recall = [
            true_positives / counts[income] if counts[income] else None
            for counts in (predicted, actual)
        ]
        expected.append(
            (
                income,
                actual[income],
                predicted[income],
                true_positives,
                *precision_recall,
            )
        )
    assert_rows(result.rows, expected)


@query("income_feature_importance")
def test_feature_importance_is_normalized_total_split_gain(
    result, training, latest_fifth
):
    rules, holdout = latest_fifth
    node_rows = {"T": [row for row in training if row not in holdout]}
    gains = dict.fromkeys(INCOME_FEATURES, 0)
    for path, feature, threshold, *_ in sorted(
        rule for rule in rules if rule.feature_name
    ):
        for side, goes_left in (("L", True), ("R", False)):
            node_rows[path + side] = [
                row
                for row in node_rows[path]
                if (brute_force.feature_value(row, feature) <= threshold) == goes_left
            ]
        subsets = (node_rows[path], node_rows[path + "L"], node_rows[path + "R"])
        parent, left, right = (
            brute_force.purity([row["income"] for row in subset]) for subset in subsets
        )
        gains[feature.partition("=")[0]] += float(left + right - parent)
    importances = {
        feature: gain / sum(gains.values()) for feature, gain in gains.items()
    }
    assert {row.feature: row.importance for row in result.rows} == pytest.approx(
        importances
    )
    assert [row.feature for row in sorted(result.rows)] == sorted(
        importances, key=lambda name: (-importances[name], name)
    )


@query("income_feature_importance")
def test_accuracy_drop_matches_nulling_each_feature(result, latest_fifth):
    def score(overrides):
        return sum(
            brute_force.predict_from_rules(rules, row | overrides) == row["income"]
            for row in holdout
        ) / len(holdout)

    rules, holdout = latest_fifth
    accuracy_drops = {name: score({}) - score({name: None}) for name in INCOME_FEATURES}
    assert {row.feature: row.accuracy_drop for row in result.rows} == pytest.approx(
        accuracy_drops
    )


@query("income_scoring_stream")
def test_every_log_row_is_scored_once(result, sample, training):
    stated_incomes = [
        (row["id"], row["income_group"] or "") for row in sample["request_logs"]
    ]
    assert sorted(row[:2] for row in result.rows) == sorted(stated_incomes)
    assert {row.predicted_income for row in result.rows} <= {
        row["income"] for row in training
    }
    accuracy = sum(
        row.stated_income == row.predicted_income for row in result.rows
    ) / len(stated_incomes)
    assert accuracy > majority_share([income for _, income in stated_incomes])


@query("income_scoring_stream")
def test_streaming_predictions_match_reference_tree(spark, result, run_sql, training):
    rules, (columns, log_rows) = fit_verified_rules(spark, training), run_sql(
        f"WITH {FLAT_FACTS_CTE} FROM flat_facts"
    )
    expected = [
        (row[0], brute_force.predict_from_rules(rules, dict(zip(columns, row))))
        for row in log_rows
    ]
    assert_rows([(row.id, row.predicted_income) for row in result.rows], expected)


EMPTY_ON_EMPTY_INPUT = """generate_link_corpus approx_degree_quintiles link_islands rank_traps approx_page_reach
    pagerank_converged pagerank_after_refresh pagerank_by_traffic approx_distinct_clients approx_heavy_hitters
    approx_stage_percentiles stratified_split""".split()
RAISES_ON_EMPTY_INPUT = """visitor_models_job country_predictions income_predictions income_unseen_clients income_depth_search
    income_class_report income_feature_importance income_scoring_stream""".split()


@pytest.mark.parametrize(
    "name",
    [
        pytest.param(name, marks=query(name, data="empty"))
        for name in EMPTY_ON_EMPTY_INPUT
    ],
)
def test_empty_input_returns_no_rows(result, name):
    assert result.rows == [], name


@query("income_tree_rules", data="empty")
def test_empty_input_produces_root_only_tree(result):
    assert_rows(result.rows, [("T", None, None, 0, None, 0)])


@pytest.mark.parametrize("name", RAISES_ON_EMPTY_INPUT)
def test_training_rejects_empty_input(spark, data_dirs, name):
    with pytest.raises(ValueError, match="at least 5"):
        discover_queries()[name](spark, str(data_dirs["empty"]))
