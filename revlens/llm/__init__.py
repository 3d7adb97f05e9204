"""Training-data preparation: cleaning, labelling, de-duplicating, tokenizing
and packing text corpora for language models."""
