"""Operations that prepare text corpora for training language models.

Each module holds one operation as functions over DataFrames and, at its
end, the job that runs it over a folder of tables.
"""
