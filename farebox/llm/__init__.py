"""Training-corpus operators: language, duplicates, personal data, mixing, packing, archives.

Each module holds one operator with its own parameters; :mod:`farebox.llm.jobs`
applies them to the corpus tables. Nothing else in the library imports this
subpackage.
"""
