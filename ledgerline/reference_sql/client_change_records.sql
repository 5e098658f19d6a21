-- Insert, update, delete and conflict records per client identity
-- (client_id, acc_id) between the earlier and the current client extract.
WITH old AS (
    SELECT client_id, acc_id, count(*) AS n,
           any_value({'sex': sex, 'birthdate': fulldate, 'age': age, 'social': social,
                      'name': {'firstName': first, 'middleName': middle, 'lastName': last}}) AS p,
           any_value({'phone': phone, 'email': email}) AS c,
           any_value({'address_1': address_1, 'address_2': address_2, 'city': city, 'state': state,
                      'zipcode': zipcode, 'district_id': district_id}) AS a
    FROM (SELECT DISTINCT * FROM bank_clients_prior WHERE client_id IS NOT NULL)
    GROUP BY client_id, acc_id
), new AS (
    SELECT client_id, acc_id, count(*) AS n,
           any_value({'sex': sex, 'birthdate': fulldate, 'age': age, 'social': social,
                      'name': {'firstName': first, 'middleName': middle, 'lastName': last}}) AS p,
           any_value({'phone': phone, 'email': email}) AS c,
           any_value({'address_1': address_1, 'address_2': address_2, 'city': city, 'state': state,
                      'zipcode': zipcode, 'district_id': district_id}) AS a
    FROM (SELECT DISTINCT * FROM bank_clients WHERE client_id IS NOT NULL)
    GROUP BY client_id, acc_id
), paired AS (
    SELECT coalesce(o.client_id, n.client_id) AS client_id,
           CASE WHEN o.client_id IS NOT NULL THEN o.acc_id ELSE n.acc_id END AS acc_id,
           CASE WHEN o.n > 1 OR n.n > 1 THEN 'CONFLICT'
                WHEN o.client_id IS NULL THEN 'INSERT'
                WHEN n.client_id IS NULL THEN 'DELETE'
                WHEN o.p IS DISTINCT FROM n.p OR o.c IS DISTINCT FROM n.c OR o.a IS DISTINCT FROM n.a THEN 'UPDATE'
           END AS operation,
           o.p AS op, n.p AS np, o.c AS oc, n.c AS nc, o.a AS oa, n.a AS na
    FROM old o FULL OUTER JOIN new n
      ON o.client_id = n.client_id AND o.acc_id IS NOT DISTINCT FROM n.acc_id
)
SELECT client_id, acc_id, operation,
       CASE WHEN operation = 'INSERT' OR (operation = 'UPDATE' AND op IS DISTINCT FROM np) THEN np END AS personalDetails_new,
       CASE WHEN operation = 'DELETE' OR (operation = 'UPDATE' AND op IS DISTINCT FROM np) THEN op END AS personalDetails_old,
       CASE WHEN operation = 'INSERT' OR (operation = 'UPDATE' AND oc IS DISTINCT FROM nc) THEN nc END AS contactDetails_new,
       CASE WHEN operation = 'DELETE' OR (operation = 'UPDATE' AND oc IS DISTINCT FROM nc) THEN oc END AS contactDetails_old,
       CASE WHEN operation = 'INSERT' OR (operation = 'UPDATE' AND oa IS DISTINCT FROM na) THEN na END AS addressDetails_new,
       CASE WHEN operation = 'DELETE' OR (operation = 'UPDATE' AND oa IS DISTINCT FROM na) THEN oa END AS addressDetails_old
FROM paired
WHERE operation IS NOT NULL
