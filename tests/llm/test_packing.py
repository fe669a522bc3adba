"""Planning of full sequences from the number of pieces of each length."""

import numpy as np

from dimflow.llm.packing import _exact_fills


def test_used_up_lengths_do_not_hide_an_exact_fill():
    count = np.zeros(4097, np.int64)
    count[1:251] = count[3846:4096] = 1  # these fill sequences in pairs, and so use up the short lengths
    count[1500:1700] = 1                 # with two short lengths each of these would have filled the gap of 2000
    count[2096], count[700], count[600] = 1, 2, 1
    assert ([2096, 700, 700, 600], 1) in list(_exact_fills(count, 4096, 3))
