"""Corpus preparation for language models, each step a job over whole tables.

``personal_data`` tags personal data, ``contamination`` finds benchmark text,
``repeats`` and ``lines`` remove repeated passages and lines, ``chat`` renders
conversations into training examples, ``quality`` scores documents, ``nearest``
searches embeddings, ``bpe`` turns text into tokens and back, ``warc`` archives
web pages behind a URL index, ``simhash`` groups near copies, ``spelling``
groups words with their misspellings, ``resampling`` draws documents that look
like a target and ``substrings`` removes long strings of bytes that recur.
``reports`` applies each of them to the tables of a folder.
"""
