"""Corpus preparation for language-model training: language labels, duplicate removal,
decontamination, secret and toxicity scans, and tokenisation, each as a Spark job over a
``documents`` table (``doc_id``, ``text`` and any further columns).

Every job has a DataFrame-to-DataFrame operator and a function of (spark, folder) that runs
it over the folder's tables.
"""
