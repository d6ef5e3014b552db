"""Queries for feature preparation, training, evaluation and scoring of the visitor country and income models."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.jobs import training
from clickloom.operators.joins import join_with_range_pruning
from clickloom.operators.models import evaluation, features, lookup, splits
from clickloom.operators.models.drift import compute_weekly_drift
from clickloom.operators.models.features import INCOME_FEATURES, FeatureSet
from clickloom.operators.models.tree import fit_tree
from clickloom.operators.normalize import to_flat_facts, count_training_rows
from clickloom.plans.inputs import read_normalized_tables
from clickloom.plans.shared_sql import (
    FLAT_FACTS_CTE,
    REQUEST_CTES,
    RESTRICTED_COUNTRIES_SQL,
    TRAINING_ROWS_CTE,
)
from clickloom.plans.warehouse import training_rows
from clickloom.scratch import materialize, new_folder
from clickloom.session import create_local_df, run_concurrently
from clickloom.sources.tables import read_table
from clickloom.sources.versioned import write_snapshot
from clickloom.streaming.replay import replay
from clickloom.streaming.scoring import CountryScorer, IncomeScorer

TARGETS = ("country", "income")

_LOOKUP = f"""{TRAINING_ROWS_CTE}, known AS (SELECT DISTINCT client_ip, country AS known_country FROM training_rows),
fallback AS (SELECT country FROM training_rows GROUP BY country ORDER BY count(*) DESC, country LIMIT 1)"""


def _split_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    training.check_targets(*read_normalized_tables(spark, data_dir), "income")
    return splits.temporal_split(training_rows(spark, data_dir))


def visitor_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate both models, publish predictions and metrics, and return one metrics row per model."""
    return training.train_visitor_models(
        *read_normalized_tables(spark, data_dir), new_folder(spark, "model-results")
    )


def target_class_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each target has enough rows and classes for training and for a stratified split."""
    return splits.profile_classes(
        count_training_rows(*read_normalized_tables(spark, data_dir), *TARGETS), TARGETS
    )


TARGET_CLASS_PROFILE_SQL = f"WITH {TRAINING_ROWS_CTE}" + " UNION ALL ".join(
    f"""
SELECT '{target}' AS label_column, coalesce(sum(n), 0)::BIGINT AS row_count, count(*) AS class_count,
       coalesce(min(n), 0) AS smallest_class, coalesce(max(n), 0) AS largest_class,
       row_count >= 5 AND class_count >= 2 AS can_train, class_count >= 2 AND smallest_class >= 2 AS can_stratify
FROM (SELECT count(*) AS n FROM training_rows GROUP BY {target})"""
    for target in TARGETS
)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a deterministic 80/20 train/test split per target, stratified if every class has enough rows."""
    training_data = training_rows(spark, data_dir)

    def split_target(target: str, can_stratify: bool) -> DataFrame:
        labelled = training_data.select(
            F.lit(target).alias("label_column"), "id", F.col(target).alias("label")
        )
        return splits.random_split(labelled, "label" if can_stratify else None)

    profiles = target_class_profile(spark, data_dir).collect()
    target_splits = run_concurrently(
        spark,
        *(
            partial(split_target, profile.label_column, profile.can_stratify)
            for profile in profiles
        ),
    )
    return reduce(DataFrame.unionByName, target_splits)


def income_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the income features as a sparse matrix indexed by a sorted vocabulary of feature names."""
    training_data = training_rows(spark, data_dir)
    feature_set = FeatureSet.of(training_data, INCOME_FEATURES)
    return features.encode(
        training_data, feature_set, features.fit_vocabulary(training_data, feature_set)
    )


INCOME_FEATURES_SQL = f"""WITH {TRAINING_ROWS_CTE}
SELECT id, feature_name, dense_rank() OVER (ORDER BY feature_name) - 1 AS feature_index, feature_value
FROM (SELECT id, unnest(['client_ip=' || client_ip, 'country=' || country, 'gender=' || gender, 'age', 'is_banned',
                         'time_of_day=' || time_of_day, 'requested_file=' || requested_file]) AS feature_name,
             unnest([1, 1, 1, coalesce(age, -1), is_banned::INTEGER, 1, 1])::DOUBLE AS feature_value
      FROM training_rows)
QUALIFY feature_value <> 0"""


def country_lookup_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the IP-to-country lookup on the denormalized log, where an IP can have multiple countries."""
    lookup_table = lookup.fit_lookup(
        to_flat_facts(read_table(spark, data_dir, "request_logs"))
    )
    return write_snapshot(lookup_table, new_folder(spark, "country-lookup"))


COUNTRY_LOOKUP_TABLE_SQL = f"""WITH {FLAT_FACTS_CTE}
SELECT is_fallback, client_ip, first(country ORDER BY n DESC, country) AS country, max(n) AS support,
       sum(n)::BIGINT AS row_count
FROM (SELECT false AS is_fallback, client_ip, country, count(*) AS n FROM flat_facts GROUP BY client_ip, country
      UNION ALL SELECT true, '', country, count(*) FROM flat_facts GROUP BY country)
GROUP BY is_fallback, client_ip"""


def country_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the country lookup on a random 20% holdout; return all rows, with predictions for test rows."""
    result = training.evaluate_country_lookup(*read_normalized_tables(spark, data_dir))
    training.publish_evaluations([result], new_folder(spark, "model-results"))
    return result.all_rows().select(
        "id", "client_ip", "actual_country", "is_test", "predicted_country"
    )


def country_lookup_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lookup's daily accuracy on out-of-sample log rows to show how quickly it goes stale."""
    facts, ip_addresses = read_normalized_tables(spark, data_dir)
    unseen_facts = join_with_range_pruning(
        to_flat_facts(read_table(spark, data_dir, "request_logs")),
        facts,
        ["id"],
        "left_anti",
    )
    return lookup.compute_daily_accuracy(
        unseen_facts,
        lookup.fit_lookup_from_counts(count_training_rows(facts, ip_addresses)),
    )


COUNTRY_LOOKUP_BACKTEST_SQL = f"""WITH {_LOOKUP}, {FLAT_FACTS_CTE}
SELECT request_time::DATE AS request_date, count(*) AS test_rows, count(known_country) AS known_rows,
       count(*) FILTER (country = coalesce(known_country, (FROM fallback))) AS correct_rows,
       correct_rows / test_rows AS accuracy
FROM flat_facts ANTI JOIN request_facts USING (id) LEFT JOIN known USING (client_ip) GROUP BY 1"""


def country_prefix_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the country of each unseen IP address from known addresses with the same network prefix."""
    logs = read_table(spark, data_dir, "request_logs")
    ip_addresses = read_table(spark, data_dir, "ip_addresses")
    return lookup.predict_by_network(logs, ip_addresses)


_SCOPES = r"""unnest(['net24', 'net16', 'overall']) AS basis, unnest([1, 2, 3]) AS preference,
    unnest([nullif(regexp_extract(client_ip, '^(\d{1,3}\.\d{1,3}\.\d{1,3})\.\d{1,3}$', 1), ''),
            nullif(regexp_extract(client_ip, '^(\d{1,3}\.\d{1,3})\.\d{1,3}\.\d{1,3}$', 1), ''), '']) AS network"""
COUNTRY_PREFIX_MODEL_SQL = f"""WITH winners AS (
    SELECT basis, network, first(vote ORDER BY n DESC, vote) AS predicted_country, max(n) / sum(n) AS confidence
    FROM (SELECT basis, network, vote, count(*) AS n
          FROM (SELECT lower(country) AS vote, {_SCOPES} FROM ip_addresses WHERE country <> '') GROUP BY ALL)
    GROUP BY ALL
), unseen AS (SELECT client_ip FROM request_logs WHERE client_ip <> '' EXCEPT SELECT client_ip FROM ip_addresses)
SELECT client_ip, basis, predicted_country, confidence
FROM (SELECT client_ip, {_SCOPES} FROM unseen) LEFT JOIN winners USING (basis, network)
WHERE confidence IS NOT NULL OR basis = 'overall'
QUALIFY row_number() OVER (PARTITION BY client_ip ORDER BY preference) = 1"""


def country_scoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score streamed requests with the lookup, flagging restricted-country IPs that report an unrestricted country."""
    scorer = CountryScorer(spark, new_folder(spark, "country-scorer"))
    scorer.fit_once(*read_normalized_tables(spark, data_dir))
    replay(scorer.catch_up, (read_table(spark, data_dir, "raw_requests"), "id"))
    return scorer.scores.read()


COUNTRY_SCORING_STREAM_SQL = f"""WITH {_LOOKUP}, {REQUEST_CTES}
SELECT *, is_known AND lower(predicted_country) IN {RESTRICTED_COUNTRIES_SQL}
              AND lower(stated_country) NOT IN {RESTRICTED_COUNTRIES_SQL} AS is_suspect
FROM (SELECT id, client_ip, country AS stated_country, known_country IS NOT NULL AS is_known,
             coalesce(known_country, (FROM fallback)) AS predicted_country
      FROM requests LEFT JOIN known USING (client_ip))"""


def income_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the income tree on a random 20% holdout; return all rows, with predictions for test rows."""
    result = training.evaluate_tree(*read_normalized_tables(spark, data_dir))
    training.publish_evaluations([result], new_folder(spark, "model-results"))
    return result.all_rows().select(
        "id", "actual_income", "is_test", "predicted_income"
    )


def income_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the income tree on all rows, save it, and return its decision rules. Empty input yields only a root node."""
    model = fit_tree(training_rows(spark, data_dir), INCOME_FEATURES, "income")
    training.save_tree(model, new_folder(spark, "income-tree"))
    rules = (
        model.rules().drop("tree").withColumnRenamed("prediction", "predicted_income")
    )
    if rules.isEmpty():
        return create_local_df(
            spark, [("T", None, None, 0, None, 0)], rules.schema.simpleString()
        )
    return rules


def income_unseen_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the income tree with folds grouped by client IP to measure accuracy on unseen visitors."""
    training_data = materialize(training_rows(spark, data_dir), "training-rows")
    predictions = evaluation.cross_validate_by_group(
        training_data, INCOME_FEATURES, "income", "client_ip"
    )
    fold_predictions = materialize(
        predictions.select(
            "id", "client_ip", "fold", "actual_income", "predicted_income"
        ),
        "folds",
    )
    training.print_fold_accuracy(fold_predictions, "income")
    return fold_predictions


def income_depth_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare tree depths by training on earlier requests and evaluating on the latest 20%."""
    return evaluation.search_depths(
        _split_by_time(spark, data_dir), INCOME_FEATURES, "income"
    )


def income_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the income tree's per-class precision and recall on the latest 20% of requests."""
    return evaluation.build_classification_report(
        evaluation.evaluate_tree_holdout(
            _split_by_time(spark, data_dir), INCOME_FEATURES, "income"
        )
    )


def income_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the income tree's features by importance and measure their contribution on a temporal holdout."""
    return evaluation.compute_feature_importance(
        _split_by_time(spark, data_dir), INCOME_FEATURES, "income"
    )


def income_scoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the income tree, then score the streamed request log with the reloaded model."""
    scorer = IncomeScorer(spark, new_folder(spark, "income-scorer"))
    scorer.fit_once(*read_normalized_tables(spark, data_dir))
    replay(scorer.catch_up, (read_table(spark, data_dir, "request_logs"), "id"))
    return scorer.scores.read()


def model_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly feature and income label drift between new log rows and the training data."""
    logs, facts = (
        read_table(spark, data_dir, table_name)
        for table_name in ("request_logs", "request_facts")
    )
    unseen_facts = join_with_range_pruning(
        to_flat_facts(logs), facts.select("id"), ["id"], "left_anti"
    )
    return compute_weekly_drift(
        training_rows(spark, data_dir), unseen_facts, [*INCOME_FEATURES, "income"]
    )


def _input_values_sql(rows: str) -> str:
    return f"""(
    SELECT date_trunc('week', request_time)::DATE AS week_start, client_ip, country, gender, time_of_day,
           coalesce(age, -1)::VARCHAR AS age, is_banned::VARCHAR AS is_banned, requested_file, income
    FROM {rows}
) UNPIVOT (value FOR column_name IN ({", ".join(INCOME_FEATURES)}, income))"""


MODEL_INPUT_DRIFT_SQL = f"""WITH {TRAINING_ROWS_CTE}, {FLAT_FACTS_CTE}, trained AS (
    SELECT column_name, value, count(*) AS trained FROM {_input_values_sql("training_rows")} GROUP BY ALL
), arrived AS (
    SELECT week_start, column_name, value, count(*) AS arrived
    FROM {_input_values_sql("flat_facts ANTI JOIN request_facts USING (id)")} GROUP BY ALL
), compared AS (
    SELECT *, sum(arrived) OVER (PARTITION BY week_start, column_name)::BIGINT AS new_rows
    FROM arrived
    FULL JOIN (FROM trained, (SELECT DISTINCT week_start FROM arrived)) USING (week_start, column_name, value)
)
SELECT week_start, column_name, new_rows, sum(if(trained IS NULL, arrived, 0))::BIGINT AS unseen_rows,
       sum(abs(coalesce(arrived, 0) / new_rows
               - coalesce(trained, 0) / (SELECT nullif(count(*), 0) FROM training_rows))) / 2 AS distance
FROM compared GROUP BY ALL"""
