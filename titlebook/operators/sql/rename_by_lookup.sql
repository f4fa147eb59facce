SELECT result_id, champion, runner_up
FROM renamed_finals
