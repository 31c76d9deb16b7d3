"""Operations for preparing language-model training text.

Filters, near-duplicate joins, classifiers, tokenised outputs and packing over
tables of documents and pages. Each module holds one operation with its own
interface; ``jobs`` applies them to whole tables.
"""
