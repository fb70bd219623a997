-- Every score-list entry, repeats and null users kept.
SELECT row_seq, "user" FROM score_list
