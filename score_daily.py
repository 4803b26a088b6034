"""Score all customers and write the ranked list: ``spark-submit score_daily.py TABLES OUTPUT [--retrain]``."""

import argparse

from pyspark.sql import SparkSession

from lapse.model_jobs import daily_churn_scoring


def main() -> None:
    parser = argparse.ArgumentParser(description="Rank customers by their risk to stop buying.")
    parser.add_argument("tables", help="folder with the source tables")
    parser.add_argument("output", help="folder for the ranked list, as CSV and as a published table")
    parser.add_argument("--retrain", action="store_true", help="train a new model even if one is saved")
    parser.add_argument("--max-training-rows", type=int, help="rows that a tree learner is fitted on at most (default: all)")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("daily churn scoring").getOrCreate()
    daily_churn_scoring(
        spark, args.tables, force_retrain=args.retrain, output=args.output, max_training_rows=args.max_training_rows
    )
    spark.stop()


if __name__ == "__main__":
    main()
