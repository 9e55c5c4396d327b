-- Each group's latest commit per partition.
SELECT group_name, topic, partition_id, committed_offset
FROM group_commits
QUALIFY row_number() OVER (
    PARTITION BY group_name, topic, partition_id ORDER BY committed_at DESC, commit_id DESC) = 1
