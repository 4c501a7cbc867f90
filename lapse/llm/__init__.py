"""Operators for preparing large text corpora as model training data.

Each module holds one operator as a DataFrame-to-DataFrame function and, at
its end, a job that applies it to the tables of a folder:

  near_duplicates   groups of documents with similar shingle sets
  repeated_lines    drop lines repeated across many documents
  quality           quality scores learnt from overlapping heuristics
  vector_search     exact top-k inner products
  languages         languages and their shares in each document
  token_counts      token counts kept current under edits
  mixing            sample sources to target weights in fixed-length blocks
  packing           pack token sequences with little padding
  web_archive       write and read WARC archives
  fingerprints      signatures of content words behind common words
  hard_negatives    rows of other labels that score close to a positive
  toxicity          toxic texts by a lexicon learnt from labels, misspellings included
  vector_codes      short codes for vectors by codebooks of their parts
"""
