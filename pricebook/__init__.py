"""Price-list and promotion loading on Spark.

Loads supplier price sheets and limited-time-offer (promotion) sheets into an
append-only price history, a product catalog and a promotions table, and sets
each catalog row's saving from the promotion in force on its price date.
"""
