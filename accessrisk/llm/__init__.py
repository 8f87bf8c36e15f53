"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operation on a table of documents, pages or vectors; ``queries``
applies them to whole tables with the settings used in production.
"""
