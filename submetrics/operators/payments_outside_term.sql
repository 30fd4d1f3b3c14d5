-- Payments dated outside the term they pay for; 'before' wins when both hold.
SELECT p.payment_id, p.subscription_id, p.payment_date, p.payment_status, s.plan_start_date, s.plan_end_date,
       CASE WHEN p.payment_date < s.plan_start_date THEN 'before' ELSE 'after' END AS side
FROM payment p JOIN subscription s ON s.subscription_id = p.subscription_id
WHERE p.payment_date < s.plan_start_date OR p.payment_date > s.plan_end_date
