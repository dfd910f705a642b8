SELECT * FROM tag_means
