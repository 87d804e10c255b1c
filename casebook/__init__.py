"""casebook: business case studies as Spark jobs.

Composable DataFrame operators (profiling, cleaning, reshaping, encoding,
exact ranking, regression and classification, evaluation) and six studies
built from them: ride supply and demand, customer segmentation, employee
attrition, campaign response, car price modelling and digit classification.
"""

__version__ = "0.1.0"
