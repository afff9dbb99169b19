-- The stage-saving timeline job returns exactly the owner timelines.
-- include: user_timelines
