SELECT * EXCLUDE (copy_no) FROM ${feed_history}
