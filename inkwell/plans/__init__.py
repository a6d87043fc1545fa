"""The jobs, and one function per report or table taking (spark, folder of landed tables)."""
