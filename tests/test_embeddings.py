import random

import numpy as np
from pyspark.sql import functions as F
from riskweave.plans import encoders
from riskweave.sources.tables import load


def test_embedding_jobs(spark, data_root):
    root = f"{data_root}/odd"
    requests = load(spark, root, "account_requests")
    tokens = encoders.target_word2vec(spark, root)
    assert {row.token for row in tokens.collect()} == {row.token for row in encoders.target_vocabulary(spark, root).collect()}
    accounts = requests.where("request_user IS NOT NULL").select("request_user").distinct()
    for found, column, size in ((encoders.request_sequence_embedding(spark, root), "action_emb", 64), (encoders.ip_sequence_embedding(spark, root), "emb", 16)):
        assert found.count() == accounts.count() and found.select("request_user").exceptAll(accounts).count() == 0
        assert found.where((F.size(column) != size) | F.exists(column, lambda v: v.isNull() | F.isnan(v))).count() == 0
