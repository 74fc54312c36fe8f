-- Tasks eligible for reporting: released or completed, not soft-deleted,
-- not a batch bookkeeping task.
SELECT id, task_id, runset_id, life_cycle_state
FROM req_task
WHERE life_cycle_state IN ('released', 'completed')
  AND (deleted IS NULL OR deleted <> 'Y')
  AND (task_name IS NULL OR NOT starts_with(upper(task_name), 'OV_BATCH'))
