"""A default-risk model: probability that a loan is charged off or defaults.

Features come from the loan, its borrower and the borrower's credit history,
aggregated per borrower with partial aggregations before the joins.  The
model is a Spark ML pipeline (imputation, category encoding, logistic
regression), so fitting and scoring are distributed like any other job.
Loans are split into training and held-out sets by a hash of loan_id, which
is stable across runs and partitionings.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscore.functions.cleaning import restrict_category
from lendscore.session import fresh_path
from lendscore.sources.tables import ServicedBook

NUMERIC = (
    "loan_amount", "funded_amount", "loan_term_years", "intrest_rate", "monthly_installment",
    "annual_income", "emp_length", "total_high_credit_limit",
    "delinq_rows", "max_delinq_2yrs", "max_pub_rec", "max_bankruptcies", "max_inq_last_6mths",
)
CATEGORICAL = ("grade", "home_ownership", "loan_purpose")
HOME_OWNERSHIP = ("MORTGAGE", "RENT", "OWN", "ANY", "OTHER", "NONE")


def default_label(status: F.Column) -> F.Column:
    """1 for charged-off or defaulted loans, 0 for fully paid ones, NULL while the outcome is open or unknown."""
    s = F.lower(status)
    lost = s.contains("charged off") | s.contains("default")
    return F.when(lost, F.lit(1.0)).when(s.contains("fully paid"), F.lit(0.0))


def loan_features(book: ServicedBook) -> DataFrame:
    """One row per loan_book row with loan, borrower and credit-history features."""
    borrowers = book.customers.groupBy("member_id").agg(
        F.avg("annual_income").alias("annual_income"),
        F.avg("emp_length").alias("emp_length"),
        F.avg("total_high_credit_limit").alias("total_high_credit_limit"),
        F.min("grade").alias("grade"),
        F.min(restrict_category(F.upper(F.trim("home_ownership")), HOME_OWNERSHIP, "OTHER")).alias("home_ownership"),
    )
    delinq = book.delinquencies.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("delinq_rows"), F.max("delinq_2yrs").alias("max_delinq_2yrs")
    )
    details = book.details.groupBy("member_id").agg(
        F.max("pub_rec").alias("max_pub_rec"),
        F.max("pub_rec_bankruptcies").alias("max_bankruptcies"),
        F.max("inq_last_6mths").alias("max_inq_last_6mths"),
    )
    loans = book.loans.select(
        "loan_id", "member_id", "loan_amount", "funded_amount", "loan_term_years", "intrest_rate",
        "monthly_installment", restrict_category(F.col("loan_purpose")).alias("loan_purpose"),
        default_label(F.col("loan_status")).alias("label"),
    )
    out = loans.join(borrowers, "member_id", "left").join(delinq, "member_id", "left").join(details, "member_id", "left")
    out = out.withColumn("delinq_rows", F.coalesce(F.col("delinq_rows"), F.lit(0)))
    return out.select(
        "loan_id", "member_id", "label",
        *[F.col(c).cast("double").alias(c) for c in NUMERIC],
        *[F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in CATEGORICAL],
        (F.abs(F.xxhash64("loan_id")) % 5 == 0).alias("holdout"),
    )


def build_pipeline(max_iter: int = 50, reg_param: float = 0.01) -> Pipeline:
    imputed = [f"{c}_filled" for c in NUMERIC]
    indexed = [f"{c}_index" for c in CATEGORICAL]
    encoded = [f"{c}_onehot" for c in CATEGORICAL]
    return Pipeline(stages=[
        Imputer(inputCols=list(NUMERIC), outputCols=imputed, strategy="median"),
        StringIndexer(inputCols=list(CATEGORICAL), outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=imputed + encoded, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter,
                           regParam=reg_param, standardization=True),
    ])


def fit_default_model(features: DataFrame, **kw) -> PipelineModel:
    """Fit on labelled training loans (not held out)."""
    train = features.where(F.col("label").isNotNull() & ~F.col("holdout"))
    return build_pipeline(**kw).fit(train)


def score_default_risk(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Per loan: the probability of charge-off or default, the label when known, and the split."""
    scored = model.transform(features)
    return scored.select(
        "loan_id", "member_id", "label",
        vector_to_array("probability")[1].alias("default_probability"),
        F.when(F.col("holdout"), F.lit("holdout")).otherwise(F.lit("train")).alias("split"),
    )


def default_risk(book: ServicedBook) -> DataFrame:
    """Every loan's probability; the model learns from finished loans that aren't held out.

    The features are written once: fitting reads them several times.
    """
    features = loan_features(book)
    path = fresh_path(features.sparkSession, "default_risk", "features")
    features.write.parquet(path)
    features = features.sparkSession.read.schema(features.schema).parquet(path)
    return score_default_risk(fit_default_model(features), features)
