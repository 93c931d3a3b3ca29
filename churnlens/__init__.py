"""Subscription analytics on Spark DataFrames.

Raw customer, promotion and billing feeds become conformed (silver) and
analytical (gold) tables: customer features, lifetime value, Kaplan-Meier
survival, churn scores, reporting KPIs, data-quality checks, monitoring and
service-level reports.  Every operator is a plain DataFrame-to-DataFrame
function; nothing customer-sized is pulled to the Spark driver.
"""

__all__ = ["session", "functions", "sources", "operators", "plans", "streaming"]
