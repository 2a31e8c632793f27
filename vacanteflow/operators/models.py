"""Models learned from the stored postings with Spark MLlib.

- Salary band: predicts ``rango_salarial`` for negotiable or missing bands
  from the posting's categorical fields, flags, openings and experience.
- Sector: predicts ``sector_economico`` for postings with a missing or blank
  sector from the words of title, role and description.

Both hold out a check set (labelled postings whose code ends in 0 or 5) that
is never used for training, and predict for it as well, so accuracy can be
measured against the true labels. Training and scoring are distributed
MLlib stages; only the fitted model parameters reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import (IDF, HashingTF, IndexToString, OneHotEncoder, RegexTokenizer, StringIndexer,
                                VectorAssembler)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacanteflow.functions.text import is_blank
from vacanteflow.operators.reports import NEGOTIABLE

SALARY_CATEGORIES = ["nivel_estudios", "departamento", "municipio", "tipo_contrato", "cargo", "sector_economico"]
SALARY_NUMBERS = ["teletrabajo", "discapacidad", "hidrocarburos", "plaza_practica"]


def in_check_set(code: Column) -> Column:
    """Held-out labelled postings: code ending in 0 or 5."""
    return code.endswith("0") | code.endswith("5")


def _experience_features(df: DataFrame) -> DataFrame:
    months = F.col("meses_experiencia_cargo")
    openings = F.col("cantidad_vacantes")
    return df.withColumns({
        "_months": F.coalesce(months, F.lit(0)).cast("double"),
        "_months_known": months.isNotNull().cast("double"),
        "_log_openings": F.log1p(F.greatest(F.coalesce(openings, F.lit(0)), F.lit(0))).cast("double"),
    })


def salary_band_model(postings: DataFrame) -> DataFrame:
    """(codigo_vacante, prediccion) for the check set and every posting with a negotiable or missing band."""
    band = F.col("rango_salarial")
    labelled = band.isNotNull() & (band != F.lit(NEGOTIABLE))
    check = labelled & in_check_set(F.col("codigo_vacante"))
    base = _experience_features(postings.select(
        "codigo_vacante", "rango_salarial", *SALARY_CATEGORIES, *SALARY_NUMBERS,
        "meses_experiencia_cargo", "cantidad_vacantes"))
    # Missing and empty values are categories of their own, under names MLlib accepts.
    base = base.withColumns({c: F.when(F.col(c).isNull(), "<missing>").when(F.col(c) == "", "<empty>")
                             .otherwise(F.col(c)) for c in SALARY_CATEGORIES})
    train = base.where(labelled & ~check)
    target = base.where(check | ~labelled)
    indexers = [StringIndexer(inputCol=c, outputCol=f"_i_{c}", handleInvalid="keep") for c in SALARY_CATEGORIES]
    encoder = OneHotEncoder(inputCols=[f"_i_{c}" for c in SALARY_CATEGORIES],
                            outputCols=[f"_v_{c}" for c in SALARY_CATEGORIES], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"_v_{c}" for c in SALARY_CATEGORIES] + SALARY_NUMBERS
                                + ["_months", "_months_known", "_log_openings"], outputCol="_features")
    label = StringIndexer(inputCol="rango_salarial", outputCol="_label")
    lr = LogisticRegression(featuresCol="_features", labelCol="_label", predictionCol="_pred",
                            maxIter=100, regParam=0.01, elasticNetParam=0.0, family="multinomial")
    model = Pipeline(stages=[*indexers, encoder, assembler, label, lr]).fit(train)
    labels = model.stages[-2].labels
    scored = model.transform(target)
    decode = IndexToString(inputCol="_pred", outputCol="prediccion", labels=labels)
    return decode.transform(scored).select("codigo_vacante", "prediccion")


# Title and role are short and telling; repeating them weighs them against the long description.
TITLE_WEIGHT = 3


def _posting_text(df: DataFrame) -> Column:
    short = [F.coalesce("titulo_vacante", F.lit("")), F.coalesce("cargo", F.lit(""))] * TITLE_WEIGHT
    return F.lower(F.concat_ws(" ", *short, F.coalesce("descripcion_vacante", F.lit(""))))


def sector_classifier(postings: DataFrame, features: int = 1 << 17) -> DataFrame:
    """(codigo_vacante, prediccion) for the check set and every posting whose sector is missing or blank.

    Multinomial naive Bayes over TF-IDF of hashed words: training is one
    aggregation pass, and the model is a class-by-feature table.
    """
    sector = F.col("sector_economico")
    labelled = sector.isNotNull() & ~is_blank(sector)
    check = labelled & in_check_set(F.col("codigo_vacante"))
    base = postings.select("codigo_vacante", "sector_economico", _posting_text(postings).alias("_text"))
    train = base.where(labelled & ~check)
    target = base.where(check | ~labelled)
    tokens = RegexTokenizer(inputCol="_text", outputCol="_tokens", pattern="[^\\p{L}\\p{N}]+")
    tf = HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=features)
    idf = IDF(inputCol="_tf", outputCol="_features")
    label = StringIndexer(inputCol="sector_economico", outputCol="_label")
    nb = NaiveBayes(featuresCol="_features", labelCol="_label", predictionCol="_pred", smoothing=0.5)
    model = Pipeline(stages=[tokens, tf, idf, label, nb]).fit(train)
    labels = model.stages[-2].labels
    decode = IndexToString(inputCol="_pred", outputCol="prediccion", labels=labels)
    return decode.transform(model.transform(target)).select("codigo_vacante", "prediccion")
