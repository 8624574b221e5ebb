"""The medallion stages (bronze, silver, gold) and the reports built on gold."""
