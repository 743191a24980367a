"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator on a table of documents; ``jobs`` applies them to the
landed tables with production parameters. Text functions that run in Python import this
package on the executors; jobs send it there (``setup.prepare``).
"""
